"""The archive of a page table: which copy is stored, and what the others refer to."""

import hashlib

from salesmart.llm.queries import warc_round_trip


def test_the_largest_id_of_equal_pages_is_the_response(spark, scratch):
    # Pages made up for the test: large and small copies, one just under the limit, an empty and a missing one.
    large, small, under = "é" * 500, "short", "x" * 999
    pages = {1: large, 2: small, 3: large, 4: small, 5: large, 6: under, 7: under, 8: "", 9: None}
    table = spark.createDataFrame([(i, f"http://example.org/{i}", html) for i, html in pages.items()], "page_id long, url string, html string")
    table.write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r for r in warc_round_trip(spark, scratch).collect()}
    assert set(found) == set(pages)
    for id, html in pages.items():
        payload, row = (html or "").encode(), found[id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if id in (1, 3) else ("response", None))
