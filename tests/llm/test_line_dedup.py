"""Lines on many sites go everywhere but in the first document that has them."""

from ledgerline.llm.line_dedup import drop_repeated_lines

COMMON = "a line that stands on a great many sites"
NEAR = "a line that stands on three sites exactly"
RARE = "a line that stands on two sites only, often"


def test_lines(spark):
    rows = [(i, f"{COMMON}\nown text of document number {i}\n  {COMMON} ", f"s{i}", "x") for i in range(30)]
    rows += [(100, f"{NEAR}\n{RARE}\nshort", "a", None), (101, f"{NEAR}\n{RARE}\nshort", "b", None), (102, f"{NEAR}\nshort", None, None)]
    rows += [(103, f"{RARE}\n\nshort", "a", "y"), (104, None, "a", "y"), (105, "", None, "y"), (None, COMMON, "q", "y"), (106, COMMON, "q", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, site string")
    result = drop_repeated_lines(docs, min_sites=4)
    assert result.columns == [*docs.columns, "removed_lines"]
    found = {(r.doc_id, r.site): r.text for r in result.collect()}
    assert len(found) == len(rows)
    assert found[0, "x"] == rows[0][1]
    assert found[7, "x"] == "own text of document number 7"
    assert found[100, None] == found[101, None] == f"{NEAR}\n{RARE}\nshort"
    assert found[104, "y"] is None and found[105, "y"] == "" and found[106, "y"] == "" and found[None, "y"] == COMMON

    exact = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_sites=3).collect()}
    assert exact[100] == f"{NEAR}\n{RARE}\nshort"
    assert exact[101] == f"{RARE}\nshort" and exact[102] == "short"
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_short_lines_need_more_sites(spark):
    """A notice of 20 characters needs 5 sites instead of 3; a sentence of 4 needs 23. Blank lines stay."""
    rows = [(i, f"All rights reserved.\nYes.\n\n \t\r\nown text of number {i}", f"s{i}") for i in range(22)]
    rows += [(100 + i, f"Some rights reserved\nother text of number {i}", f"s{i}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found[0] == rows[0][1] and found[103] == rows[-1][1]
    assert all(found[i] == f"Yes.\n\n \t\r\nown text of number {i}" for i in range(1, 22))
    more = spark.createDataFrame([(200, "Yes.", "s22")], docs.schema)
    assert drop_repeated_lines(docs.unionByName(more)).where("doc_id = 200").first().text == ""
