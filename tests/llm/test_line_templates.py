"""Template lines; the texts are made up for the tests."""

import random

from scoreline.llm.line_templates import drop_template_lines

SCHEMA = "doc_id long, text string, line string, dropped int"


def test_drops_filled_in_templates_and_keeps_prose(spark):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(25))
    rows, expected = [], {}
    for i in range(60):
        own = [prose(), prose(), f"Part {i}"]
        extra = [f"Posted on 2024-01-{i:02d} by {rng.choice(['ann', 'bob', 'cy'])}{i} in news and views", "All rights reserved by the owner", "short line"]
        if i % 2:
            own.insert(1, f"Posted on my own wall by accident, {prose()}")
        text = [own[0], *(extra if i < 40 else []), *own[1:]]
        rows.append((i, "\n".join(text), None, i))
        expected[i] = "\n".join(own)
    copies = "\n".join(prose() for _ in range(4))
    rows += [(100 + i, copies, "x", 1) for i in range(30)]
    expected |= {100 + i: copies for i in range(30)}
    got = drop_template_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert len(got) == len(rows) and all(r.dropped == r.doc_id for r in got if r.doc_id < 100)


def test_short_pages_lose_boilerplate_and_near_copies_stay_whole(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    notice = "This page may be copied by anyone who names its author and the place where it was found"
    own = {i: prose(6) for i in range(30)}
    copied = [prose(12) for _ in range(40)]
    near = {100 + i: "\n".join([*copied[:i], prose(12), *copied[i + 1 :]]) for i in range(20)}
    rows = [(i, f"{text}\n{notice}", None, i) for i, text in own.items()] + [(i, text, None, i) for i, text in near.items()]
    got = drop_template_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == own | near


def test_copies_lose_what_other_texts_have_too(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    notice = "Printed by the office of the town on paper that it made from old books"
    copied = [prose(15) for _ in range(8)]
    rows = [(i, "\n".join([*copied, notice]), None, i) for i in range(25)] + [(100 + i, f"{prose(40)}\n{notice}", None, i) for i in range(12)]
    got = {r.doc_id: r.text for r in drop_template_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {got[i] for i in range(25)} == {"\n".join(copied)}
    assert not any(notice in text for text in got.values())


def test_lines_of_one_document_are_no_template(spark):
    log = "\n".join(f"Copied file number {i} to the second disk" for i in range(50))
    got = drop_template_lines(spark.createDataFrame([(1, log, None, 1)], SCHEMA)).collect()
    assert [r.text for r in got] == [log]


def test_odd_tables(spark):
    assert drop_template_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e", "x", 1), (1, "a b c d e\n\n", "x", 1), (1, "a b c d e\n\n", "x", 1), (2, None, None, None), (3, "", "", 0)]
    rows += [(9, " ".join(map(str, range(300_000))), None, None)]
    got = drop_template_lines(spark.createDataFrame(rows, SCHEMA), 2).collect()  # equal rows are one document
    assert sorted(map(str, got)) == sorted(str(r) for r in spark.createDataFrame(rows, SCHEMA).collect())
