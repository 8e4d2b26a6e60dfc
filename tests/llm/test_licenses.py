"""Tests for license detection. All projects and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter

from pyspark.sql.functions import col

from shelfsight.llm import queries
from shelfsight.llm.license_templates import RIGHTS_RESERVED, built_in_templates
from shelfsight.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.corpus import generate_text, read_texts
from tests.support import assert_rows, make_df, get_physical_plan

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
MIT = "Released under the MIT Licence."


def test_files_inherit_from_nearest_license_file(spark, as_if_large):
    dual_license = "Apache-2.0 AND MIT"
    file_tree = [
        (
            "COPYING",
            "GNU GENERAL PUBLIC LICENSE\nVersion 3\n\nPreamble",
            "GPL-3.0",
            None,
        ),
        ("top.c", None, "GPL-3.0", ""),
        (
            "a/LICENSE.md",
            f"All rights reserved.\n\n{generate_text(1, 99)}\n\n{MIT}",
            "MIT",
            None,
        ),
        ("a/b/c/deep.py", "pass", "MIT", "a"),
        ("/a//./b/odd.py", "", "MIT", "a"),
        ("ab/sibling.py", "the software is distributed over many nodes", "GPL-3.0", ""),
        ("a/own.py", "# SPDX-License-Identifier: MPL-2.0\nimport os", "MPL-2.0", None),
        (
            "a/late",
            f"{generate_text(2, 30_000)}. Licensed under CC BY-NC 4.0. End",
            "CC-BY-NC-4.0",
            None,
        ),
        (
            "a/closed.py",
            "Copyright 2020 Acme Inc. All rights reserved.",
            RIGHTS_RESERVED,
            None,
        ),
        ("a/license.py", "def check(): pass", "MIT", "a"),
        ("a/vendor/LICENSE", "Ask Acme before you use this.", UNRECOGNIZED, None),
        ("a/vendor/lib.py", "pass", UNRECOGNIZED, "a/vendor"),
        ("dual/LICENSE-MIT", MIT, "MIT", None),
        (
            "dual/LICENSE-APACHE",
            "Apache License\nVersion 2.0, January 2004",
            "Apache-2.0",
            None,
        ),
        ("dual/x/lib.rs", "", dual_license, "dual"),
        ("dual/x/lib.rs", "", dual_license, "dual"),
        (
            "two.txt",
            f"{MIT}\n{generate_text(3, 99)}\nLicensed under Apache-2.0",
            dual_license,
            None,
        ),
        (None, MIT, "MIT", None),
        (None, "nothing", None, None),
    ]
    result = scan_licenses(
        make_df(
            spark, [(None, path, text) for path, text, _, _ in file_tree], FILES_SCHEMA
        )
    )
    expected = [
        (path, license_id, inherited_from)
        for path, _, license_id, inherited_from in file_tree
    ]
    assert_rows(result.select("path", "license", "inherited_from"), expected)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_detects_every_template_in_wrapped_comment(spark):
    def make_source_file(notice):
        comment = textwrap.indent(
            textwrap.fill(notice, 72, break_on_hyphens=False), " * "
        )
        return f"/* Copyright (C) 2020 Acme\n *\n{comment}\n */\nint main() {{}}"

    templates = built_in_templates(spark).filter(col("text").contains(" ")).collect()
    files = [(i, None, make_source_file(row.text)) for i, row in enumerate(templates)]
    rows = scan_licenses(make_df(spark, files, FILES_SCHEMA)).collect()
    assert {(row.license, templates[row.doc_id].text) for row in rows} == set(templates)


def test_similarity_matches_tfidf_cosine(spark):
    templates = [
        ("B", "license to share"),
        ("A", "license to share"),
        ("C", "no license to sell"),
    ]
    texts = ["license to share share now", "no license", "license to share"]

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        idf = {
            term: math.log(1 + 3 / (doc_freq[term] or 1)) for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        similarities = [
            (
                name,
                sum(
                    w * compute_tfidf(template).get(term, 0)
                    for term, w in compute_tfidf(text).items()
                ),
            )
            for name, template in sorted(templates)
        ]
        return max(similarities, key=lambda pair: pair[1])

    files = make_df(
        spark, [(i, "x", text) for i, text in enumerate(texts)], FILES_SCHEMA
    )
    templates_df = make_df(
        spark, [*templates, (None, "x"), ("D", None)], "license STRING, text STRING"
    )
    result = scan_licenses(files, templates_df, min_similarity=0.1).select(
        "license", "similarity"
    )
    assert_rows(result, list(map(find_best_match, texts)), tolerance=1e-6)


def test_detects_license_named_in_each_document(spark, any_corpus):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": RIGHTS_RESERVED,
        "": None,
    }
    files = queries.read_table(spark, any_corpus, "documents").withColumnRenamed(
        "source", "path"
    )
    phrase_pattern = re.compile("|".join(license_by_phrase) + "$")
    expected = [
        (doc_id, license_by_phrase[phrase_pattern.search(text)[0]])
        for doc_id, text in read_texts(any_corpus)
    ]
    assert_rows(scan_licenses(files).select("doc_id", "license"), expected)
