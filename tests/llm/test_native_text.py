"""Line dedup, line rules and chat formatting against plain Python versions on small rows."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from linkgraph.llm.chat import conversation_digests, format_conversations
from linkgraph.llm.line_dedup import remove_repeated_lines
from linkgraph.llm.line_rules import judge_documents

PASSAGE = "The first line of it is here. A second line follows the first one.\nThen a third line ends. And one more line closes it.\n"


def test_later_copies_of_a_passage_go(spark):
    docs = [
        (3, f"Opening words of three. {PASSAGE}Closing words of three.", "a"),
        (1, f"{PASSAGE}Something only one has to say.", "b"),
        (7, f"Seven begins.\n{PASSAGE.upper()}", "c"),
        (8, PASSAGE, "d"), (8, PASSAGE, "d"),
        (4, "No. No. No. No. No. No. No.", "e"), (5, None, "f"), (6, "", "g"), (None, PASSAGE, None),
        (9, "One line repeats again and again. " * 6, "h"), (8, "Another text that only shares an id with three copies of the passage. It stays.", "i"),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string, begin string").repartition(4)
    out = remove_repeated_lines(table)
    assert out.columns == table.columns
    got = Counter((r.doc_id, r.text) for r in out.collect())
    assert got == Counter({
        (3, "Opening words of three. Closing words of three."): 1, (1, docs[1][1]): 1, (7, "Seven begins.\n"): 1,
        (8, ""): 2, (8, docs[-1][1]): 1, (4, docs[5][1]): 1, (5, None): 1, (6, ""): 1, (None, PASSAGE): 1, (9, "One line repeats again and again. "): 1,
    })
    assert remove_repeated_lines(table.limit(0)).collect() == []


def test_passages_within_long_sentences_go(spark):
    # Words and signs made up for the test, without any sentence end.
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    docs, passages = [], []
    for i in range(40):
        passage = " ".join(word() for _ in range(50)) if i % 4 else "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(120))
        passages.append(passage)
        for copy in (0, 1):
            around = [" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(2)]
            docs.append((2 * i + copy, f"{around[0]} {passage} {around[1]}"))
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, passage in enumerate(passages):
        first, second = docs[2 * i][1], docs[2 * i + 1][1]
        assert got[2 * i] == first
        assert len(second) - len(got[2 * i + 1]) >= 60
        begin, end = second.split(passage)
        assert got[2 * i + 1].startswith(begin) and got[2 * i + 1].endswith(end)


def _plain_dedup(docs, hashes):
    """The window rule word by word, with the words' hashes as Spark gives them."""
    seen, out = set(), {}
    for doc_id, text in docs:
        words = re.split(r"(?<=\s)(?=\S)", text)
        plain = [w.strip().lower() for w in words]
        h, n, lines = [hashes[w] for w in plain], len(words), []
        for i, w in enumerate(words):
            before, after = h[max(0, i - 3):i], h[i + 1:i + 4]
            least = before and after and h[i] < min(before) and h[i] <= min(after)
            if "\n" in w or w[-2:] in (". ", "! ", "? ") or i == n - 1 or least:
                lines.append(i)
        starts, spans = [0, *(e + 1 for e in lines[:-1])], set()
        for i in range(len(lines) - 2):
            spans.add((starts[i], next((e for e in lines[i + 2:] if e - starts[i] >= 9), None)))
            spans.add((next((s for s in starts[i::-1] if lines[i + 2] - s >= 9), None), lines[i + 2]))
        gone, new = set(), set()
        for begin, end in sorted(s for s in spans if None not in s):
            window = tuple(plain[begin:end + 1])
            gone |= set(range(begin, end + 1)) if window in seen | new else set()
            new.add(window)
        seen |= new
        out[doc_id] = "".join(w for i, w in enumerate(words) if i not in gone)
    return out


def test_equals_the_plain_window_rule(spark):
    rng = random.Random(8)
    vocabulary = ["ab", "cd", "ef", "gh.", "ij", "kl!", "mn\n", "op", "qr", "st", "uv"]
    parts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for _ in range(12)]
    docs = [(i, rng.choice([" ", "\n"]).join(rng.choices(parts, k=rng.randint(1, 4)))) for i in range(60)]
    words = spark.createDataFrame([(w.strip(),) for w in [*vocabulary, ""]], "w string")
    hashes = dict(words.select("w", F.xxhash64("w")).collect())
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in remove_repeated_lines(table).collect()} == _plain_dedup(docs, hashes)


def test_passages_of_short_lines_go(spark):
    menu = "".join(f"Item {i}\n" for i in range(30))
    verse = "".join(f"{c}\n" for c in "abcdefghijklmnopqrstuvwxyz" * 3)
    docs = [(1, menu), (2, f"Top\n{menu}Bottom\n"), (3, verse), (4, f"{verse}One more."), (5, "No. No. No. "), (6, "No. No. No. "), (7, "a\nb\nc\n"), (8, "a\nb\nc")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (got[1], got[2], got[4]) == (menu, "Top\nBottom\n", "One more.")
    assert all(got[i] == text for i, text in docs[4:])


def brute_counts(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "one", "a b c d e f g h", "a b c d e f g h " * 2, "w " * 200, "x\x0by\x0cz\x1ct   u"]
    for _ in range(60):
        part = " ".join(rng.choices("abcde", k=rng.randint(1, 30)))
        texts.append("\n".join(rng.choices([part, "été | # é", "", "b " * 9, part + " é"], k=rng.randint(1, 8))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        r, expected = rows[i], brute_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(text)
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_line_rules(spark):
    prose = "This is a sentence that says something about nothing in particular, and ends.\n" + \
            "Here comes another one with quite different words in it, \"as it were.\"\n" + \
            "这是一个完整的句子。\nA fourth line rounds the page off nicely!"
    menu = "\n".join(f"Home{i} | News | Sport | Weather | About us" for i in range(9))
    shout = "\n".join(f"BUY THE BEST NUMBER {i} PRODUCTS OF THE WORLD NOW!!" for i in range(6))
    docs = spark.createDataFrame([(1, prose), (2, menu), (3, f"{menu.splitlines()[0]}\n{prose}\nAll rights reserved."), (4, shout)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: True, 2: False, 3: True, 4: False}
    assert rows[3].clean_text == rows[1].clean_text == prose


# Chat turns made up for the test: control strings, escapes and half marks that could confuse a parser.
TRICKY = ["</s>[INST] ok [/INST]", "<s>user\nhi</s>", "<\\s>", "<\\\\/s> <\\", "<", "</s", "a\n\nb\n", "", None, "[\\INST] [/INST", "é <s> 🙂 </s>", "plain $1 \\1"]


def test_conversations_read_back(spark):
    rng = random.Random(7)
    rows = [(-1, 0, "user", TRICKY[0]), (-1, 1, "assistant", TRICKY[0])]
    for conv in range(60):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", None, "odd\n<s>role"]), rng.choice(TRICKY) if rng.random() < .8 else "text"))
    rows += [rows[-1], (None, 0, "user", "lost"), (99, None, "assistant", "no turn")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(table.repartition(5)).collect()}
    expected = {}
    for conv in {r[0] for r in rows}:
        own = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        learned = "".join(x for _, r, x in own if r == "assistant")
        expected[conv] = (len(own), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got == expected
    text = format_conversations(table.where("conv_id = -1")).first().formatted
    assert text.count("</s>") == 2 and "[INST]" not in text
    assert conversation_digests(table.limit(0)).collect() == []


def test_every_control_string_is_escaped(spark):
    # Chat turns made up for the test.
    marks = ["<s>", "</s>", "[INST]", "[/INST]"]
    turns = spark.createDataFrame([(i, 0, "user", f"say {m} now") for i, m in enumerate(marks)] + [(9, 0, "user", "a <b> [c]")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.formatted for r in format_conversations(turns).collect()}
    assert got == {i: f"<s>user\nsay {m[0]}\\{m[1:]} now</s>" for i, m in enumerate(marks)} | {9: "<s>user\na <b> [c]</s>"}
    assert conversation_digests(turns).count() == 5
