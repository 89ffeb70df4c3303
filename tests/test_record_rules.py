"""Which XML records count as releases, and numbers of 19 digits. All records are made up for the test."""

from groovelake.sources.release_xml import parse_records, typed_columns

BODY = '<release id="{}" status="Accepted"><title>A</title><master_id>1234567890123456789</master_id><notes><![CDATA[</release> x]]></notes></release>'
GOOD = [
    BODY.format(1), "﻿" + BODY.format(2), "<!-- note --> " + BODY.format(3), "<!DOCTYPE release>\n" + BODY.format(4),
    '<?xml version="1.0"?>\n' + BODY.format(5) + "\n<!-- end -->\n", BODY.format(9223372036854775807), '<release id="7"/>',
]
BAD = [BODY.format(1) + "text", BODY.format(1) + BODY.format(2), BODY.format(1) + "<open>", BODY.format(9223372036854775808), BODY.format("x"), "<other id='1'/>"]


def test_one_release_element_and_nothing_else(spark):
    rows = [(i, text) for i, text in enumerate(GOOD + BAD)]
    parsed = parse_records(spark.createDataFrame(rows, "record_no long, record string"))
    assert {r.record_no: r._good for r in parsed.collect()} == {i: i < len(GOOD) for i in range(len(rows))}
    typed = typed_columns(parsed.where("_good").selectExpr("*", "null as received_at")).collect()
    assert {r.release_id for r in typed} == {1, 2, 3, 4, 5, 7, 9223372036854775807}
    assert {r.master_id for r in typed if r.release_id != 7} == {1234567890123456789}
