"""Tests for tokenization, token files and packing, using full-text tokenization as the reference."""

import json
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis.strategies import lists, sampled_from
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from shelfsight.llm import packing, queries, tokenizing
from shelfsight.llm.token_files import write_token_files
from tests.llm.corpus import TEXTS_SCHEMA, generate_text, read_texts
from tests.support import assert_rows, make_df, overridden, get_physical_plan

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

EDGE_CASE_CHARS = [*"aZ9 \n\t.,'|<é×\u0301\u00a0\u2003\u3000\x85日😀Σİ"]
EDGE_CASE_CHARS += ["'s", "  ", "<|endoftext|>", "word", "^ ~"]


@cache
def definition(name):
    return Path(tokenizing.vocabulary_file(name)).read_text("utf-8")


@cache
def tokenizer_and_encoder(name):
    return Tokenizer.from_str(definition(name)), tokenizing.Encoder(
        definition(name), 7, 2000
    )


def encode_text(text, name, eos_id):
    return [
        *tokenizer_and_encoder(name)[0].encode(text, add_special_tokens=False).ids,
        eos_id,
    ]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=400, deadline=None, database=None)
@given(lists(lists(sampled_from(EDGE_CASE_CHARS)).map("".join), min_size=1))
def test_word_cache_does_not_change_token_ids(name, texts):
    ids, offsets = tokenizer_and_encoder(name)[1].encode(pa.array(texts))
    encoded = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert encoded == [encode_text(text, name, 7) for text in texts]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(definition(BYTE_LEVEL))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "first line,\nsecond."
    ids, _ = tokenizing.Encoder(json.dumps(config), 0).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_str(json.dumps(config)).encode(text).ids, 0]


def test_token_files_contain_all_documents_in_order(spark, any_corpus):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = queries.token_files(spark, any_corpus).orderBy("start").collect()
    encoded = [
        (doc_id, encode_text(text, WORD_LEVEL, 2))
        for doc_id, text in read_texts(any_corpus)
    ]
    expected = Counter((doc_id, len(ids), crc32(ids)) for doc_id, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert rows == sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(r.n_tokens for r in rows)
    )


def test_orc_stripes_support_indexes_predicate_pushdown_and_parallel_reads(
    spark, output
):
    text_col = concat_ws(" ", *(F.hex(xxhash64("id", lit(i))) for i in range(4)))
    documents_df = spark.range(12_000).select(
        (col("id") * 2).alias("doc_id"), text_col.alias("text")
    )
    two_partition_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, two_partition_conf):
        vocab_path = tokenizing.vocabulary_file(BYTE_LEVEL)
        token_files = write_token_files(
            documents_df, output, vocab_path, 0, stripe_bytes=1 << 16
        )

    jvm = spark._jvm
    file_name = token_files.manifest().first().file_name
    options = jvm.org.apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    path = jvm.org.apache.hadoop.fs.Path(f"{output}/shards/{file_name}")
    reader = jvm.org.apache.orc.OrcFile.createReader(path, options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {(s.getColumn(), s.getKind().name()) for s in footer.getStreamsList()}
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1000
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        assert token_files.read().select(spark_partition_id()).distinct().count() > 2

    def count_scanned_rows(df):
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return leaves.head().metrics().apply("numOutputRows").value()

    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = token_files.lookup([5000])
        assert sum("/shards/" in file for file in matched_df.inputFiles()) == 1
        assert (
            count_scanned_rows(matched_df) <= 1000
            and count_scanned_rows(token_files.lookup([5001])) == 0
        )
    assert matched_df.first().ids == encode_text(
        documents_df.filter("doc_id = 5000").first().text, BYTE_LEVEL, 0
    )
    assert token_files.lookup([-1]).isEmpty() and token_files.lookup([]).isEmpty()
    assert (
        "ids"
        not in get_physical_plan(token_files.read().drop("ids")).partition(
            "ReadSchema"
        )[2]
    )


def test_packed_pieces_are_intact_and_contiguous(spark, any_corpus):
    expected = []
    for doc_id, text in read_texts(any_corpus):
        ids = encode_text(text, BYTE_LEVEL, 0)
        boundaries = [0, *range(len(ids), 0, -2048)[::-1]]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece_index, start, end - start, crc32(ids[start:end]))
            )
    rows = queries.packed_pieces(spark, any_corpus).collect()
    assert Counter(row[:5] for row in rows) == Counter(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 2048 + 1


def test_each_placement_minimizes_sum_of_squares():
    capacity = 30
    lengths = random.Random(1).choices(range(1, 31), k=500)
    packer, gaps = packing.SumOfSquaresPacker(capacity, sum(lengths)), []

    def sum_of_squares(sequence_id, length):
        new_gaps = [*gaps, capacity]
        new_gaps[sequence_id] -= length
        return sum(n * n for gap, n in Counter(new_gaps).items() if 0 < gap < capacity)

    for length in lengths:
        candidates = [
            sequence_id for sequence_id, gap in enumerate(gaps) if gap >= length
        ]
        if not candidates or len(gaps) * capacity < sum(lengths):
            candidates.append(len(gaps))
        sequence_id, offset = packer.place(length)
        assert sum_of_squares(sequence_id, length) == min(
            sum_of_squares(c, length) for c in candidates
        )
        gaps += [capacity] * (sequence_id == len(gaps))
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_packing_round_trips_regardless_of_input_partitioning(spark):
    texts = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(300)]

    def pack(documents_df):
        vocab_path = tokenizing.vocabulary_file(BYTE_LEVEL)
        return packing.pack_documents(
            documents_df, vocab_path, 0, 256, documents_per_group=50
        )

    packed_df = pack(make_df(spark, texts, TEXTS_SCHEMA))
    assert_rows(
        pack(make_df(spark, texts[::-1], TEXTS_SCHEMA).repartition(3)),
        packed_df.collect(),
    )
    unpacked = {
        doc_id: row.ids[start:end]
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    }
    assert unpacked == {
        doc_id: encode_text(text, BYTE_LEVEL, 0) for doc_id, text in texts
    }
