"""Dumps with invented names: what changes, what stays, and how they are written."""

import glob
import os

from rowkeeper.plans import pseudonyms


def test_odd_names_and_columns(spark):
    """Made-up lines: a block with its columns in another order, escapes, NULL, an empty name, and a name outside the block."""
    text = ["COPY public.employees (last_name, employee_id, first_name) FROM stdin;", "Ann\t1\t\\N", "\t2\tAnn", "a\\tb\t3\t\\\\N", "\\.", "Ann\t1\tAnn"]
    lines = spark.createDataFrame([("d", i + 1, t) for i, t in enumerate(text)], "dump_file string, line_no bigint, line string")
    got = [r.line for r in pseudonyms.pseudonymize(lines, b"key").orderBy("line_no").collect()]
    assert [got[i] for i in (0, 4, 5)] == [text[i] for i in (0, 4, 5)]
    first, second, third = (line.split("\t") for line in got[1:4])
    assert first[1:] == ["1", "\\N"] and second[2] == first[0] != "Ann" and len({first[0], second[0], third[0], third[2]}) == 4
    assert got == [r.line for r in pseudonyms.pseudonymize(lines, b"key").orderBy("line_no").collect()]
    assert got[1] != pseudonyms.pseudonymize(lines, b"other").orderBy("line_no").collect()[1].line
    plan = pseudonyms.pseudonymize(lines, b"key")._jdf.queryExecution().toString()
    assert bytes(b ^ 0x36 for b in b"key").hex().upper() not in plan.upper() and os.linesep.join(text) not in plan
