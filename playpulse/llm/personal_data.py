"""Finding personal data in texts, also where it is disguised.

Plain identifiers are found in the text as it stands.  Disguised ones are found
after transducers have rewritten it: letters that only look Latin, spelled
digits, and words or brackets that stand for ``@`` and ``.``.  The rewriting
keeps where each character came from, so what is found there is reported by its
place in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so the rest of a long run is not tried again.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters that look like Latin ones: Cyrillic, then Greek.
HOMOGLYPHS = dict(zip("авеіјкморсԛѕтухѵАВЕІЈКМНОРЅТХ" + "αιοντυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abeijkmopcqstyxvABEIJKMHOPSTX" + "aiovtuABEZHIKMNOPTYX"))
HOMOGLYPHS |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}

# Names of the digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {name: str(i) for names in DIGIT_NAMES for i, name in enumerate(names.split())}

_NAME = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_SPELLED = re.compile(rf"(?<!\w){_NAME}(?:[ -]{_NAME}){{2,}}(?!\w)", re.IGNORECASE)
_AT = r"\s*[\[({<]\s*at\s*[\])}>]\s*"
_DOT = r"\s*[\[({<]\s*dot\s*[\])}>]\s*"
_NAME_PART = r"[A-Za-z0-9._%+-]++"
_HOST = r"(?<=[A-Za-z0-9])(?:\s+at\s+|" + _AT + r"|@)[A-Za-z0-9-]+(?:(?:\s+dot\s+|" + _DOT + r"|\.)[A-Za-z0-9-]+)+"
# Bare words stand for signs only in a whole address: first dot last at host dot tld.
# Names joined by dots match also without a host, so that a long row of them is read once.
_BARE = re.compile(rf"(?<![A-Za-z0-9._%+-]){_NAME_PART}(?:(?:(?:\s+dot\s+|{_DOT})(?!at\s){_NAME_PART})++(?P<far>{_HOST})?|(?P<near>{_HOST}))", re.IGNORECASE)
_AT_SIGN = re.compile(_AT + r"|\s+at\s+", re.IGNORECASE)
_DOT_SIGN = re.compile(_DOT + r"|\s+dot\s+", re.IGNORECASE)
_SPELLED_DOT = re.compile(r"(?<=[0-9])(?:" + _DOT + r"|\s+dot\s+)(?=[0-9])", re.IGNORECASE)
_LOOKALIKE = re.compile("[" + "".join(HOMOGLYPHS) + "]+")
_BRACKETED = re.compile(r"[\[({<]\s*at\s*[\])}>]")


def emails(text: str) -> list[tuple[int, int]]:
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of plain identifiers, by start and then by kind as listed."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


class Rewriting:
    """A text under rewriting that knows the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.changed = text, False
        # Pieces of the present text: where each starts, its source span, and whether it was rewritten.
        self._starts, self._sources = [0], [(0, len(text), False)]

    def apply(self, pattern: re.Pattern, replace) -> None:
        """Rewrite each match; ``replace`` gives the new text, or None to leave a match alone."""
        out, starts, sources, at, size = [], [], [], 0, 0

        def copy(upto: int) -> None:
            nonlocal at, size
            while at < upto:
                i = bisect_right(self._starts, at) - 1
                end = min(upto, self._starts[i + 1] if i + 1 < len(self._starts) else len(self.text))
                a, b, rewritten = self._sources[i]
                starts.append(size)
                sources.append((a, b, True) if rewritten else (a + at - self._starts[i], a + end - self._starts[i], False))
                out.append(self.text[at:end])
                size += end - at
                at = end

        for m in pattern.finditer(self.text):
            new = replace(m)
            if new is None or new == m[0]:
                continue
            copy(m.start())
            starts.append(size)
            sources.append((*self.source(m.start(), m.end()), True))
            out.append(new)
            size += len(new)
            at = m.end()
        if out:
            copy(len(self.text))
            self.text, self.changed, self._starts, self._sources = "".join(out), True, starts, sources

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text from which ``text[start:end]`` came."""
        i, j = bisect_right(self._starts, start) - 1, bisect_right(self._starts, end - 1) - 1
        (a, _, first), (b, c, last) = self._sources[i], self._sources[j]
        return (a if first else a + start - self._starts[i]), (c if last else b + end - self._starts[j])


def _spell_out(m: re.Match) -> str:
    return "".join(_DIGITS[name.lower()] for name in re.split("[ -]", m[0]))


def _address(m: re.Match) -> str | None:
    host = m["far"] or m["near"]
    if not host:
        return None
    text = _DOT_SIGN.sub(".", m[0])
    bare = re.match(r"\s+at\s", host, re.IGNORECASE) and not _DOT_SIGN.search(m[0])
    return None if bare else _AT_SIGN.sub("@", text, count=1)


def disguised(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) in ``text`` of identifiers that appear once it is rewritten."""
    rewriting = Rewriting(text)
    if not text.isascii():
        rewriting.apply(_LOOKALIKE, lambda m: "".join(map(HOMOGLYPHS.__getitem__, m[0])))
    lower = rewriting.text.lower()
    # A digit name inside a run stands between separators.
    if not _DIGITS.keys().isdisjoint(lower.replace("-", " ").split()):
        rewriting.apply(_SPELLED, _spell_out)
    if "dot" in lower or _BRACKETED.search(lower):
        rewriting.apply(_SPELLED_DOT, lambda m: ".")
        rewriting.apply(_BARE, _address)
    if not rewriting.changed:
        return []
    found = []
    for start, kind, end in identifiers(rewriting.text):
        first, last = rewriting.source(start, end)
        found.append((first, kind, last))
    return found


def personal_data(text: str) -> tuple[list[tuple[int, str, int]], list[tuple[int, str, int]]]:
    """Plain identifiers, and disguised ones that no plain one of their kind covers, in order."""
    plain = identifiers(text)
    hidden = disguised(text)
    if not hidden:
        return plain, []
    # Plain identifiers of a kind don't overlap, so only the last one that starts no later can cover another.
    known = {kind: sorted((a, b) for a, k, b in plain if k == kind) for kind in KINDS}

    def covered(start: int, kind: str, end: int) -> bool:
        at = bisect_right(known[kind], (start, len(text)))
        return at > 0 and end <= known[kind][at - 1][1]

    return plain, [found for found in hidden if not covered(*found)]


def _spans(found: list[tuple[int, str, int]]) -> str:
    ordered = sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row's text: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` in code points, disguised identifiers
    included; the counts and the digest cover the plain ones.  A null text
    counts as empty.
    """
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    def find(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                plain, extra = personal_data(text.as_py() or "")
                kinds = [kind for _, kind, _ in plain]
                rows.append([*map(kinds.count, KINDS), sha256(_spans(plain).encode()).hexdigest(), _spans(plain + extra)])
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, schema)
