"""Synthetic sample files, small enough to compute the expected results by hand."""

RATING_FILE = [
    '"User-ID";"ISBN";"Book-Rating"',
    '"1";"001X";"0"',
    '"1";"0028";"8"',
    '"2";"001X";"10"',
    '"2";"0036";"6"',
    '"3";"001X";"0"',
    '"3";"001X";"0"',
    '"3";"0044";"5"',
    '"3";"9999";"7"',
    '"4";"0028";"9"',
    '"9";"0028";"4"',
    '"1";"001X";"high"',
]
USER_FILE = [
    '"User-ID";"Location";"Age"',
    '"1";"porto";"34"',
    '"2";"porto";NULL',
    '"3";"austin";"51"',
    '"4";"a coru&ntilde;a";"28"',
    '"5";"lyon";"NULL"',
]
BOOK_FILE = [
    '"ISBN";"Title";"Author";"Year";"Publisher";"S";"M";"L"',
    '"001X";"Tides";"A. Reed";"1999";"North";"s";"m";"l"',
    '"0028";"Dunes";"A. Reed";"2001";"North";"s";"m";"l"',
    '"0036";"Salt &amp; Stone";"B. Moss";"2003";"North";"s";"m";"l"',
    '"0044";"The ISBN Guide";"C. Vale";"0";"North";"s";"m";"l"',
    '"0052";"Unread";"D. Finch";"1987";"North";"s";"m";"l"',
]

DOCUMENTS_SCHEMA = "doc_id BIGINT, label DOUBLE, text STRING"
TRAINING_ROWS = [
    (1, 1.0, "Fun, fun film."),
    (2, 1.0, "Top-notch fun"),
    (3, 1.0, "The top film"),
    (4, 0.0, "Bad, bad film."),
    (5, 0.0, "The dull plot"),
]
TEST_ROWS = [
    (11, 1.0, "fun fun top"),
    (12, 1.0, "Fun film with great acting"),
    (13, 1.0, "The fun, bad fun"),
    (14, 0.0, "bad plot"),
    (15, 0.0, ""),
]
CLASS_FILES = {
    f"{split}_{sentiment}.txt": [
        text for _, label, text in documents if label == class_label
    ]
    for split, documents in (("train", TRAINING_ROWS), ("test", TEST_ROWS))
    for sentiment, class_label in (("pos", 1.0), ("neg", 0.0))
}
