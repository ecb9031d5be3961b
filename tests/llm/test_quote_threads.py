"""Conversations rebuilt from quotes; the messages are made up for the tests."""

from scoreline.llm.quote_threads import link_quotes

SCHEMA = "message_id long, sent long, text string, level int"


def test_nested_quotes_build_the_conversation(spark):
    rows = [
        (1, 10, "Shall we meet?\nOn Monday perhaps."),
        (2, 20, "Ann wrote:\n> Shall we meet?\n\nYes, gladly."),
        (3, 30, "Bob wrote:\n> Ann wrote:\n> > shall we  MEET\n> Yes, gladly.\nThen Monday."),
        (4, 15, "Something else"),
        (5, 40, "Shall we meet?"),  # the same question again
        (6, 50, "> Shall we meet?\nNo."),
        (7, 60, "> never written by anyone\nWho said that?"),
        (8, 5, "> Shall we meet?\ntoo early"),
    ]
    got = link_quotes(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()
    assert [(r.message_id, r.parent_id, r.conversation_id, r.depth, r.text) for r in got] == [
        (1, None, 1, 0, "Shall we meet?\nOn Monday perhaps."),
        (2, 1, 1, 1, "Yes, gladly."),
        (3, 2, 1, 2, "Then Monday."),
        (4, None, 4, 0, "Something else"),
        (5, None, 5, 0, "Shall we meet?"),
        (6, 5, 5, 1, "No."),
        (7, None, 7, 1, "Who said that?"),
        (8, None, 8, 1, "too early"),
    ]


def test_common_passage_links_to_the_latest_writer(spark):
    rows = [(i, i * 7, "hello all" if i % 3 == 0 else "> hello all\nreply", 0) for i in range(600)]
    got = link_quotes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.message_id, r.parent_id) for r in got} == {(i, None if i % 3 == 0 else i - i % 3) for i in range(600)}


def test_rare_lines_decide_between_conversations(spark):
    rows = [(1, 10, "Lunch on Friday?\nThanks", 0), (2, 20, "The report is done.\nThanks", 0), (3, 30, "> Lunch on Friday?\n> Thanks\nYes.", 0), (4, 40, "Lunch on Friday?", 0)]
    rows += [(i, i, "Lunch on Friday?", 0) for i in range(50, 60)]  # written later, so no origin of the quote
    got = link_quotes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id) for r in got if r.message_id < 4} == {1: (None, 1), 2: (None, 2), 3: (1, 1)}


def test_deeper_quotes_bridge_missing_messages(spark):
    rows = [
        (1, 10, "Who has the key?", 0),
        (2, 20, "> Who has the key?\n:-)", 0),
        (3, 30, "> > Who has the key?\n> :-)\nI have it.", 0),  # quotes a message without letters
        (5, 50, "> > > Who has the key?\n> > I have it.\n> Good to know.\nSo bring it.", 0),  # quotes a missing message
    ]
    got = link_quotes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.message_id, r.parent_id, r.conversation_id) for r in got] == [(1, None, 1), (2, 1, 1), (3, 1, 1), (5, 3, 1)]


def test_odd_tables(spark):
    assert link_quotes(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, 1, "a", 1), (1, None, "a", 1), (2, 2, None, None), (3, 3, "> a\nb", 1), (3, 3, "> a\nb", 1), (4, 4, "", 1)]
    got = link_quotes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.message_id or 0, r.conversation_id, r.text) for r in got if r.message_id != 1) == [(0, None, "a"), (2, 2, None), (3, 3, "b"), (3, 3, "b"), (4, 4, "")]
