from forecourt.llm.quotes import link_conversations, parse_quotes

#: Made-up messages.
FIRST = "Shall we meet on Monday?\nI am free all day.\n\nAnn"
SECOND = "Ann wrote:\n> Shall we meet on Monday? I am\n> free all day.\n>\n> Ann\n\nMonday is fine."
THIRD = ("On Tuesday Bob wrote:\n> Ann wrote:\n>> Shall we meet on Monday? I am free all day.\n> > \n>> Ann\n>\n> Monday is fine.\n\n"
         "Good, see you > then.")


def test_levels_and_own_text():
    own, passages = parse_quotes(THIRD)
    assert own == "Good, see you > then."
    assert passages == [(2, "Shall we meet on Monday? I am free all day."), (2, "Ann"), (1, "Monday is fine."), (0, "Good, see you > then.")]


def test_conversations(spark):
    rows = [(30, 3, "a", THIRD), (10, 1, "a", FIRST), (20, 2, "b", SECOND), (20, 2, "b", SECOND), (40, 4, "c", None), (50, 5, "c", ""),
            (60, 6, "d", "> nobody wrote this\nTrue."), (70, 0, "e", "> Monday is fine.\nToo early."), (None, 1, "f", "lost"), (80, None, None, "timeless")]
    messages = spark.createDataFrame(rows, "message_id bigint, sent_at bigint, role string, text string").withColumnRenamed("x", "part")
    found = {r.message_id: r for r in link_conversations(messages).collect()}
    assert [found[i][:4] for i in (10, 20, 30)] == [(10, 0, 10, None), (10, 1, 20, 10), (10, 2, 30, 20)]
    assert found[20].text == "Monday is fine." and found[30].text == "Good, see you > then."
    assert {i: found[i][:4] for i in (40, 50, 60, 70, 80)} == {i: (i, 0, i, None) for i in (40, 50, 60, 70, 80)}
    assert found[None].conversation_id is None and found[None].text == "lost"
    assert link_conversations(messages.limit(0)).count() == 0


def test_long_conversation_over_many_partitions(spark):
    rows = [(i, i, "u", (f"> line {i - 1}\n\n" if i else "") + f"line {i}") for i in range(300)]
    messages = spark.createDataFrame(rows, "message_id bigint, sent_at bigint, role string, text string")
    assert sorted(r[:4] for r in link_conversations(messages).collect()) == [(0, i, i, i - 1 if i else None) for i in range(300)]


def test_equal_messages_are_told_apart_by_what_they_quote(spark):
    """Made-up mails: two conversations hold the same message, one holds an empty one; one reply quotes only parts."""
    rows = [(1, "Lunch at noon?"), (2, "> Lunch at noon?\n\nFine with me."), (3, "Can you sign the lease?\n\nIt is on your desk."),
            (4, "> Can you sign the lease?\n>\n> It is on your desk.\n\nFine with me."),
            (5, "> > Can you sign the lease?\n> >\n> > It is on your desk.\n>\n> Fine with me.\n\nThank you."),
            (6, "> > It is on your desk.\n>\n> Fine with me.\n\nWhich desk?"),
            (7, "> > Lunch at noon?\n>\n> Fine with me.\n\nSee you there."),
            (8, "> Which desk?"), (9, "> > Which desk?\n>\n\nYou sent an empty mail.")]
    messages = spark.createDataFrame([(i, i, "u", text) for i, text in rows], "message_id bigint, sent_at bigint, role string, text string")
    found = {r.message_id: (r.conversation_id, r.reply_to) for r in link_conversations(messages).collect()}
    assert found == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (3, 4), 7: (1, 2), 8: (3, 6), 9: (3, 8)}
