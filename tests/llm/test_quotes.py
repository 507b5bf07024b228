from obsroll.llm.quotes import link_replies

SCHEMA = "conv_id int, turn int, role string, text string"


def test_nested_quotes_give_reply_order(spark):
    # Made-up mail turns.
    rows = [
        (1, 0, "a", "Shall we meet?\nOn Monday."),
        (1, 1, "b", "On 1 May, a wrote:\n> Shall  we meet?\n> On monday.\n\nYes."),
        (1, 2, "c", "> > Shall we meet?\n> > On Monday.\n> Yes.\nMe too."),
        (1, 3, "b", "> Shall we meet?\n> On Monday.\nAnother answer\n> Me too.\nGood."),
        (1, 4, "d", "> never said\nWhat?"),
        (2, 0, "a", "Yes."),
        (2, 1, "a", None),
        (2, 2, "a", ""),
        (None, 5, "a", "> Yes.\nalone"),
        (2, None, "a", "> Yes.\nno turn"),
        (2, 0, "a", "Yes."),
    ]
    found = link_replies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) - 1
    turn = {r.message_id: r.turn for r in found}
    one = {r.turn: r for r in found if r.conv_id == 1}
    assert {t: turn.get(r.reply_to) for t, r in one.items()} == {0: None, 1: 0, 2: 1, 3: 0, 4: None}
    assert {t: (turn[r.thread], r.depth) for t, r in one.items()} == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (0, 1), 4: (4, 0)}
    assert one[1].text == "Yes." and one[2].text == "Me too." and one[3].text == "Another answer\nGood."
    assert one[4].text == "> never said\nWhat?"
    assert all(r.reply_to is None and r.depth == 0 for r in found if r.conv_id != 1)
    assert {r.text for r in found if r.conv_id == 2} == {"Yes.", None, "", "> Yes.\nno turn"}


def test_long_chain_and_empty_table(spark):
    rows = [(1, i, "a", (f"> say {i - 1}\n" if i else "") + f"say {i}") for i in range(40)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "2 AS level")
    assert {r.turn: r.depth for r in link_replies(frame).collect()} == {i: i for i in range(40)}
    assert link_replies(frame.limit(0)).count() == 0


def test_quotes_of_parts(spark):
    # Made-up mail turns.
    rows = [
        (1, 0, "a", "Hello,\n\nthe meeting is on Monday.\nPlease bring the plans.\n\nThe room is\nstill open."),
        (1, 1, "b", "Hello,\n\nI cannot come on Monday.\nIs Tuesday possible?"),
        (1, 2, "c", "> Please bring the plans.\nWhich ones?"),
        (1, 3, "d", "> The room is still\n> open.\nTake mine."),
        (1, 4, "e", "> Hello,\n>\n> Is Tuesday possible?\nYes."),
        (1, 5, "f", "> the meeting is on Monday.\nGood.\n> Is Tuesday possible?\nNo.\n> Please bring the plans.\nI will."),
        (1, 6, "g", "> Hello,\n> this was said in another conversation.\nWhat?"),
    ]
    found = link_replies(spark.createDataFrame(rows, SCHEMA)).collect()
    turn = {r.message_id: r.turn for r in found}
    assert {r.turn: turn.get(r.reply_to) for r in found} == {0: None, 1: None, 2: 0, 3: 0, 4: 1, 5: 0, 6: None}


def test_only_known_quotes_are_removed(spark):
    # Made-up mail turns.
    rows = [
        (1, 0, "a", "How do I print?"),
        (1, 1, "b", "> How do I print?\nType this:\n>>> print(1)\n1"),
        (1, 2, "c", "On this Knuth wrote:\na whole book."),
        (1, 3, "d", "On Monday, a wrote:\n\n> How do I print?\n\nOn paper.\nOn Friday, x wrote:\n> something else"),
        (1, 4, "e", "> On Monday, a wrote:\n> > How do I print?\n> On paper.\nThanks."),
    ]
    found = {r.turn: r.text for r in link_replies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] == "Type this:\n>>> print(1)\n1" and found[2] == rows[2][3]
    assert found[3] == "On paper.\nOn Friday, x wrote:\n> something else"
    assert found[4] == "Thanks."
