import hashlib
import random
import re

from indicatorlake.llm.pii import anchors, find_personal_data, find_spans, mask_personal_data, masked

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def base_of(text):
    return [s for s in find_spans(text, anchors()) if s[0] in PATTERNS]


def test_base_kinds_equal_plain_patterns():
    rng = random.Random(4)
    # made up for this test: fragments of numbers and addresses, joined at random
    bits = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "x_y", "1", "4", "255", "256", "00", "4111 1111 1111 1111",
            "4111-1111-1111-1111", "10.0.0.1", "1.2.3", "me@site.org", "+44 20 7946 0958", "é", "٣", "\n", "user%"]
    for _ in range(4_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(1, 14)))
        assert base_of(text) == plain_spans(text), repr(text)


def test_found_beyond_the_base_kinds():
    # credentials made up for this test
    text = 'password=ab12cd34ef token = "99887766ff" ftp://joe:pw12@host.example token of thanks'
    found = [(k, text[a:b]) for k, a, b in find_spans(text, anchors())]
    assert ("account", "ab12cd34ef") in found and ("account", "99887766ff") in found
    assert ("login", "joe:pw12@host.example") in found
    assert len([k for k, _ in found if k == "account"]) == 2


def test_values_after_each_cue():
    # account numbers and passwords made up for this test
    for text, value in {
        "IBAN: DE89 3704 0044 0532 0130 00 and more": "DE89 3704 0044 0532 0130 00",
        "iban DE89370400440532013000.": "DE89370400440532013000",
        "IBAN: DE88 3704 0044 0532 0130 00": None,  # wrong check digits
        "account number: 12345678": "12345678",
        "Account No. 12345678, thanks": "12345678",
        "account 12345678": "12345678",
        "Account number is 1234-5678-90": "1234-5678-90",
        "account: GB82 WEST 1234 5698 7654 32": "GB82 WEST 1234 5698 7654 32",
        "account=ab12cd34": "ab12cd34",
        "password: correcthorse.": "correcthorse",
        'Password = "river & stone"': "river & stone",
        "account of 2023": None,
        "on account 2023 2024": None,
        "token of thanks": None,
        "the secret is everything2": None,
    }.items():
        found = [text[a:b] for k, a, b in find_spans(text, anchors()) if k == "account"]
        assert found == ([value] if value else []), text


def test_table(docs, texts, no_docs):
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts) and find_personal_data(no_docs).count() == 0
    base = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans("9" * 30_000))
    row = next(r for r in rows if r["doc_id"] == 408)
    assert row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()


def test_masks(spark):
    text = "mail joe@site.org or +44 20 7946 0958, é 10.0.0.1."  # made up for this test
    assert masked(text, find_spans(text, anchors())) == "mail <EMAIL> or <PHONE>, é <IP_ADDRESS>."
    docs = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "", None)], "doc_id int, text string, masked_text string")
    made = mask_personal_data(docs)
    assert made.columns == docs.columns
    assert [r["text"] for r in made.orderBy("doc_id").collect()] == ["mail <EMAIL> or <PHONE>, é <IP_ADDRESS>.", None, ""]


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "a" * 200_000 + "@", "1" * 300_000, "1." * 150_000, "+1" * 100_000, "@" * 300_000,
                 "password:" * 30_000, "account:" * 30_000, "iban " * 60_000, "account 1" * 30_000, "account: " + "1 " * 100_000):
        find_spans(text, anchors())
