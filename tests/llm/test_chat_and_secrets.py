import hashlib
import random
import re

from pyspark.sql import functions as F

from flowmetrics.llm.chat import conversation_digests, format_conversations
from flowmetrics.llm.secret_scan import RULES, redact, scan_secrets, secret_report
from flowmetrics.llm.trigrams import trigram_query
from tests.llm.rows import documents, odd_texts, prose

# Made-up turns that hold the template's control strings and its escapes.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi </turn>\n### user: again"), (1, 2, "user", None),
    (2, 0, "user", r"\### Assistant: </turn> ok"), (2, 1, "assistant", r"\b\h\t \\ \### </turn>"),
    (3, 0, "sys: tem\\e", "### ### "), (3, 1, "assistant", ""), (3, 1, "assistant", ""), (3, 2, None, "x:y: z"),
    (4, 1, "assistant", "é\U0001f600 ok"), (4, 0, "a\\", ": \\"), (None, 0, "assistant", "alone"),
]


def test_conversations_are_read_back_as_written(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as formatted")
    rows = {r.conv_id: r for r in format_conversations(turns).collect()}
    digests = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert len(rows) == 5
    for conv, row in rows.items():
        source = [(r or "", t or "") for _, _, r, t in sorted((t for t in TURNS if t[0] == conv), key=lambda t: t[1])]
        assert row.round_trip and [(t.role, t.text) for t in row.turns] == source
        learned = [t.written for t in row.turns if t.role == "assistant"]
        assert [row.formatted[s.start : s.end] for s in row.loss_spans] == learned
        every = "".join(f"{r}\n{t}\n" for r, t in source)
        loss = "".join(t for r, t in source if r == "assistant")
        got = digests[conv]
        assert (got.n_turns, got.loss_chars, got.formatted_chars) == (len(source), len(loss), len(row.formatted))
        assert got.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert "hello" in rows[1].formatted and rows[1].formatted.count("</turn>") == 3
    assert format_conversations(turns.limit(0)).count() == 0


# Made-up credentials, none of them in use anywhere.
SECRETS = [
    "password=abcdefgh1 é and token: 'short' x API_KEY = \"Zz9/+_.=-aaaa\"",
    "secret=token:abcdefgh1 secret: password=abcdefgh1", "AKIA" + "A1" * 8 + " AKIAAKIA AKIA" + "B" * 11,
    "x" + "0123456789abcdef" * 2 + "g" + "f" * 31, "\U0001f600 passwd\"='" + "a1" * 20,
    "-----BEGIN RSA PRIVATE KEY-----", "tokentokentoken=abcdefghi", "to ken pass word sec ret",
]


def searched(text):
    """The three base kinds, found with the plain expressions."""
    out = []
    value = r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    kinds = [
        (r"(?i)(password|passwd|secret|token|api_?key)" + value, 2, 8), (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32),
    ]
    for n, (pattern, group, least) in enumerate(kinds):
        out += [(m.start(), n, m.end()) for m in re.finditer(pattern, text or "", re.A) if len(m[group]) >= least]
    return sorted(out)


def test_secrets_equal_a_plain_search(spark):
    rows = [*odd_texts(), *((100 + i, s) for i, s in enumerate(SECRETS)), *((200, SECRETS[0]),) * 3]
    rows += [(300 + i, prose(i, 50) + " " + SECRETS[i % 8]) for i in range(40)]
    docs = documents(spark, rows).selectExpr("*", "'x' as key", "2 as rules")
    found = scan_secrets(docs).collect()
    assert len(found) == len(rows) and all(r.key == "x" for r in found)
    for r in found:
        assert [tuple(s) for s in r.secret_spans if s.kind < 3] == searched(r.text), r.text
    for r in secret_report(docs.where("doc_id >= 100")).collect():
        text = dict(rows)[r.doc_id]
        spans = ",".join(f"{RULES[k].kind}:{a}:{b}" for a, k, b in searched(text))
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_redaction_leaves_no_secret(spark):
    docs = scan_secrets(documents(spark, list(enumerate(SECRETS))))
    rows = docs.select("text", "secret_spans", redact(F.col("text"), F.col("secret_spans")).alias("clean")).collect()
    for r in rows:
        want, at = "", 0
        for s in r.secret_spans:
            if s.start >= at:
                want += r.text[at : s.start] + "[SECRET]"
            at = max(at, s.end)
        assert r.clean == want + r.text[at:]


def test_no_part_of_a_private_key_survives_redaction(spark):
    # Made-up key bodies: random letters, no real keys.
    draw = random.Random(6)
    lines = ["".join(draw.choices("abcXYZ0189+/", k=64)) for _ in range(25)] + ["q7Zk/w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = []
    for gap in ("\n", "\r\n", "\\n", "\n    ", '\\n"\n "', "\n> "):
        whole = gap.join([begin, *lines])
        keys += [whole + gap + end, whole]
    keys += [begin + "\n" + fields + "\n".join(lines) + tail for tail in ("", "\n" + end)]
    keys += [" ".join([begin, *lines, end]), begin + "\n" + "\n".join(lines * 4000) + "\n" + end, begin + "\n" + "\n".join(lines * 4000)]
    rows = [(i, f"see this {key}\nand the text goes on") for i, key in enumerate(keys)]
    rows.append((len(keys), f"{keys[1]}\nwords between\n{keys[0]} the end"))
    docs = scan_secrets(documents(spark, rows))
    clean = dict(docs.select("doc_id", redact(F.col("text"), F.col("secret_spans"))).collect())
    for i in range(len(keys)):
        assert clean[i] == "see this [SECRET]\nand the text goes on", rows[i][1][:200]
    assert clean[len(keys)] == "[SECRET]\nwords between\n[SECRET] the end"


def test_many_secrets_in_one_text(spark):
    # made-up checksums, as in a list of files, and a made-up key block at the end
    lines = [f"{i:032x}  file{i}.bin" for i in range(100_000)]
    block = "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 1\n\nabcd\n=ab12\n-----END PGP PRIVATE KEY BLOCK-----"
    docs = scan_secrets(documents(spark, [(1, "\n".join([*lines, block]))]))
    row = docs.select(F.size("secret_spans").alias("n"), redact(F.col("text"), F.col("secret_spans")).alias("clean")).first()
    assert row.n == 100_001
    assert row.clean == "\n".join([*(f"[SECRET]  file{i}.bin" for i in range(100_000)), "[SECRET]"])


def test_trigram_queries():
    assert trigram_query(r"AKIA[A-Z0-9]{12,}") == [[["aki", "kia"]]]
    assert trigram_query(r"[0-9a-f]{32,}") == []
    assert trigram_query(r"(abcd|xy)z") == [[["abc", "bcd", "cdz"], ["xyz"]]]
    assert trigram_query(r"(ab|xyz)[0-9]") == []
