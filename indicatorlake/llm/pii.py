"""Personal data in texts: anchors found in one pass, then grown and checked by small parsers."""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.tables import map_texts

#: Kinds in the order in which spans are listed; the first four follow fixed patterns.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
MASKS = {"email": "<EMAIL>", "ip": "<IP_ADDRESS>", "card": "<CARD>", "phone": "<PHONE>", "account": "<ACCOUNT>", "login": "<LOGIN>"}
#: Words that announce an account number or a secret.
CUES = ("account", "api_key", "apikey", "iban", "passwd", "password", "secret", "token")

LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
FOUR_PARTS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may stand between a cue and its value: ``number``, ``No.``, a quote, a colon or equals sign, spaces.
LABEL = re.compile(r"""(?:[ _-]{0,3}(?:(?:number|num|no|nr)\b\.?|\#))?["']?[ ]{0,3}(?:[:=]|is\b)?[ ]{0,3}["']?""", re.I)
CODE = re.compile(r"[A-Za-z0-9_+/.-]{8,}")
PLAIN_NUMBER = re.compile(r"[0-9]{8,}+(?!\w)")
SPACED_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){5,}+(?!\w)")
PASSWORD = re.compile(r"""["']?[ ]{0,3}[:=][ ]{0,3}(?:"([^"\n]{4,200})"|'([^'\n]{4,200})'|["']?([^\s"'<>]{5,}[^\s"'<>.,;:)\]}]))""")
IBAN_START = re.compile(r"[A-Z]{2}[0-9]{2}(?=[ -]?[A-Z0-9])", re.I)
#: Characters of each country's account numbers in the international form.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        row.split(":") for row in (
            "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
            "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG",
            "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HU LB NI PL SV",
            "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
        )
    )
    for country in countries.split()
}
LOGIN = re.compile(r"[^\s/@:\"'<>]{1,100}:[^\s/@\"'<>]{1,100}@[A-Za-z0-9.-]+")


def anchors() -> ahocorasick.Automaton:
    """Automaton of at-signs, plus signs, digits, schemes and identifier cues."""
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for anchor, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        automaton.add_word(anchor, (kind, len(anchor)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(form, (cue, len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_end(text: str, at: int) -> int | None:
    """End of the valid international account number that starts at ``at``, single spaces or hyphens allowed."""
    size = IBAN_LENGTHS.get(text[at : at + 2].upper()) if IBAN_START.match(text, at) else None
    if not size:
        return None
    found, end = "", at
    while len(found) < size and end < len(text):
        c = text[end]
        if c.isascii() and c.isalnum():
            found += c
        elif c not in " -" or text[end - 1] in " -":
            return None
        end += 1
    if len(found) < size or text[end : end + 1].isalnum():
        return None
    return end if int("".join(str(int(c, 36)) for c in found[4:] + found[:4])) % 97 == 1 else None


def cue_value(cue: str, text: str, at: int) -> tuple[int, int] | None:
    """Span of the value that a cue ending at ``at`` announces."""
    if cue in ("password", "passwd"):
        m = PASSWORD.match(text, at)
        return m.span(m.lastindex) if m else None
    label = LABEL.match(text, at)
    start = label.end()
    if start == at:
        return None
    if cue in ("account", "iban"):
        if end := iban_end(text, start):
            return start, end
        if IBAN_START.match(text, start) and text[start : start + 2].upper() in IBAN_LENGTHS and cue == "iban":
            return None  # fails its check digits
        if m := (SPACED_NUMBER if label[0].strip(" \"'") else PLAIN_NUMBER).match(text, start):
            return m.span()
    elif ":" not in label[0] and "=" not in label[0]:
        return None
    m = CODE.match(text, start) if label[0].strip(" \"'") else None
    return m.span() if m and any(c.isdigit() for c in m[0]) else None


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by kind as listed, then by start.

    Each kind is matched left to right without overlaps; a match that fails
    its check is skipped whole. Different kinds may overlap.
    """
    spans: dict[str, list] = {kind: [] for kind in KINDS}
    ends = dict.fromkeys((*KINDS, "digit"), 0)  # where the next match of a kind may begin

    for last, (kind, length) in automaton.iter(text):
        at = last - length + 1
        if at < ends["account" if kind in CUES else kind]:
            continue
        if kind == "digit":
            ends["digit"] = DIGITS.match(text, at).end()
            if at >= ends["ip"] and (m := FOUR_PARTS.match(text, at)):
                ends["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                    spans["ip"].append((at, m.end()))
            if at >= ends["card"] and (m := SPACED_DIGITS.match(text, at)):
                ends["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append((at, m.end()))
        elif kind == "email":
            start = at
            while start > ends["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                ends["email"] = m.end()
                spans["email"].append((start, m.end()))
            else:
                ends["email"] = at + 1
        elif kind == "phone":
            if m := PHONE.match(text, at):
                ends["phone"] = m.end()
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans["phone"].append((at, m.end()))
        elif kind == "login":
            if m := LOGIN.match(text, last + 1):
                ends["login"] = m.end()
                spans["login"].append((last + 1, m.end()))
        elif span := cue_value(kind, text, last + 1):
            ends["account"] = span[1]
            spans["account"].append(span)
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of e-mail addresses, IP addresses, card and phone numbers, and all spans.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by kind,
    then start; beside the four counted kinds it holds values announced by a
    cue such as ``password=`` or ``IBAN`` (``account``) and credentials inside links
    (``login``). ``base_sha256`` is the digest of the four kinds' part.

    Null and empty texts have no spans; repeated rows each get a row; other
    columns are ignored. Each text is read once, in time that grows with its
    length.
    """

    def start():
        automaton = anchors()

        def each(texts):
            found = [find_spans(t or "", automaton) for t in texts]
            counts = {f"n_{k}": pa.array([sum(s[0] == k for s in own) for own in found], pa.int64()) for k in BASE_KINDS}
            base = [listed([s for s in own if s[0] in BASE_KINDS]) for own in found]
            return counts | {
                "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
                "spans": pa.array(map(listed, found), pa.string()),
            }

        return each

    own = docs.select(F.col(id_col), F.col(text_col))
    return map_texts(own, text_col, ", ".join(f"n_{k} bigint" for k in BASE_KINDS) + ", base_sha256 string, spans string", start)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind's mark; overlapping spans get the first one's."""
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            parts += [text[at:start], MASKS[kind]]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its text replaced by marks such as ``<EMAIL>``; null texts stay null."""

    def start():
        automaton = anchors()
        return lambda texts: {
            "masked_text": pa.array([None if t is None else masked(t, find_spans(t, automaton)) for t in texts], pa.string())
        }

    numbered = docs.toDF(*[f"in{i}" for i in range(len(docs.columns))])  # no name can then clash with the new one
    text = f"in{docs.columns.index(text_col)}"
    changed = map_texts(numbered, text, "masked_text string", start).withColumnRenamed("masked_text", text)
    return changed.select(*numbered.columns).toDF(*docs.columns)
