"""Code search against brute force, and threads from made-up mail."""

import random
import re
from math import comb

from firnline.llm import code_search
from firnline.llm.code_search import nearest_codes, segments_for
from firnline.llm.quoted_threads import rebuild_conversations


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = [rng.choice(centres) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)]
    codes += [codes[0]] * 20 + [rng.getrandbits(64) for _ in range(60)]
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, (None, 5), (999, None)], "id long, code long")
    got = {}
    for r in nearest_codes(table, table.filter("id % 40 = 0"), k=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.distance, r.id)
    for q in range(0, len(codes), 40):
        best = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:7]
        assert [got[q][k] for k in range(1, 8)] == best
    assert nearest_codes(table.limit(0), table).count() == 0
    assert nearest_codes(table.filter("id < 3"), table.filter("id = 1"), k=7).count() == 3


def test_lookups_of_a_far_query_do_not_multiply_with_the_codes():
    def lookups(codes, distance):
        segments = segments_for(codes)
        return sum(comb(width, r) for _, width in segments for r in range(distance // len(segments) + 1))

    # Distances of the tenth nearest among so many random codes.
    assert lookups(50_000, 18) < 2 * lookups(10_000, 20) < 1000


def test_crowded_segment_values_lose_no_code(spark, monkeypatch):
    monkeypatch.setattr(code_search, "ROW_CODES", 8)
    codes = [(i, i % 5 << 40 | i) for i in range(300)]
    table = spark.createDataFrame(codes, "id long, code long")
    got = nearest_codes(table, table.filter("id = 77"), k=12).orderBy("rank").collect()
    assert [(r.distance, r.id) for r in got] == sorted(
        ((c ^ codes[77][1]).bit_count(), i) for i, c in codes)[:12]


def test_threads_follow_quotes(spark):
    # Made-up messages: a thread of four, a second one with the same greeting, and odd rows.
    mail = [
        (1, "Hello"),
        (2, "> hello\nFine, thanks"),
        (3, "> > Hello\n> Fine,  thanks\nGood to hear"),
        (4, ">> Fine, thanks\n> Good to hear\nBye"),
        (5, "Hello"), (6, None), (7, ""), (8, "> never said\nWhat?"), (None, "Hello"), (4, "again"),
    ]
    rows = rebuild_conversations(spark.createDataFrame(mail[:-1], "message_id long, text string")).collect()
    got = {r.message_id: (r.conversation_id, r.turn, r.reply_to, r.text) for r in rows}
    assert got == {1: (1, 0, None, "Hello"), 2: (1, 1, 1, "Fine, thanks"), 3: (1, 2, 2, "Good to hear"),
                   4: (1, 3, 3, "Bye"), 5: (5, 0, None, "Hello"), 6: (6, 0, None, ""), 7: (7, 0, None, ""),
                   8: (8, 0, None, "What?")}
    twice = spark.createDataFrame(mail, "message_id long, text string")
    assert rebuild_conversations(twice).count() == 8


def test_partial_interleaved_and_deep_quotes_find_their_message(spark):
    # Made-up messages.
    mail = [
        (1, "First point here\n\nSecond point\nwith two lines"),
        (2, "> Second point with\n> two lines\nI agree"),
        (3, "> First point here\nNo\n> with two lines\nYes"),
        (4, ">>>> first point HERE\n>> unheard of\nDeep"),
        (5, ">>> I agree\n> > > >> Deep\nNearest known level counts"),
    ]
    got = {r.message_id: r.reply_to for r in rebuild_conversations(
        spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 1, 5: 2}


def plain_replies(mail):
    """Each message's parent by comparing it with every earlier one."""
    def passages(lines, level):
        text = "\n".join(line if n == level else "" for n, line in lines)
        found = [text, *re.split(r"\n[ \t]*\n", text), *text.split("\n")]
        return [w for w in dict.fromkeys(" ".join(re.findall(r"[^\W_]+", t.lower())) for t in found) if w]

    said = {}
    for i, text in mail:
        lines = []
        for line in (text or "").split("\n"):
            marks = re.match(r"(?:[ \t]*>)*", line)[0]
            lines.append((marks.count(">"), re.sub("^ ", "", line[len(marks):])))
        said[i] = [passages(lines, level) for level in range(max(n for n, _ in lines) + 2)]
    parents = {}
    for i, levels in said.items():
        best = []
        for level, found in list(enumerate(levels))[1:]:
            for passage in found:
                for same in (True, False):
                    # Only the first message that said it, with or without the same quote, is considered.
                    first = min((j for j, other in said.items() if passage in other[0] and (
                        not same or other[1][:1] == (levels + [[]])[level + 1][:1])), default=i)
                    if first < i:
                        best.append((level, -len(passage), not same, first))
        parents[i] = min(best)[-1] if best else None
    return parents


def test_replies_equal_comparing_all_messages(spark):
    """Random made-up mail from few words, so that many messages say the same."""
    rng = random.Random(8)
    mail = []
    for i in range(1, 250):
        lines = []
        for _ in range(rng.randint(0, 3)):
            other = rng.choice(mail)[1] if mail else ""
            kept = [line for line in other.split("\n") if rng.random() < 0.7]
            lines += [rng.choice([">", "> "]) + line for line in kept]
            lines += [" ".join(rng.choices(["a", "B", "c!"], k=rng.randint(0, 3)))] * rng.randint(0, 1)
        lines.append(" ".join(rng.choices(["a", "b", "c", "d"], k=rng.randint(1, 4))))
        mail.append((i, "\n".join(lines)))
    got = {r.message_id: r.reply_to for r in rebuild_conversations(
        spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert got == plain_replies(mail) and len(set(got.values())) > 20
    assert rebuild_conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0
