"""Personal data in texts: fixed patterns, and a semi-Markov random field for looser spellings.

The fixed patterns find e-mail addresses, IP addresses, payment card numbers
and international phone numbers.  People also write these in ways no strict
pattern covers ("jo (at) mail (dot) org", a phone number without its country
code).  Stretches that could hold such a spelling are cut by a semi-Markov
conditional random field: every candidate segment is scored as a whole, by its
digit groups, separators, check digit and neighbours, and a dynamic programme
over segments of bounded length picks boundaries and kinds together.  Its
spans are added where no pattern matched; pattern matches always stay, and what
lies between them is scored on its own.

The field is fitted by conditional likelihood on spellings made up from rules.
Counter-examples are dates, times, years, amounts, versions, order numbers, page
ranges, coordinates and columns of numbers.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from ledgerscope.llm.batches import map_rows

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Possessive, so that a long run of digits is read once; a shorter start in the same run cannot succeed.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Longest segment of the field, in tokens.
MAX_TOKENS = 24
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
_NUMBERS = re.compile(r"[+(]{0,2}[0-9](?:[^A-Za-z0-9\n]{0,3}[0-9]){6,}+")
_AT = re.compile(r" ?(?:@|[(\[](?i:at)[)\]]) ?| AT ")
_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
_AFTER_AT = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?: ?(?:\.|[(\[](?i:dot)[)\]]) ?| DOT )[A-Za-z0-9-]{1,63}){1,5}")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end, "email"
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then by kind."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that could hold a loosely written entity."""
    for match in _NUMBERS.finditer(text):
        yield match.span()
    if "@" in text or " AT " in text or "at)" in text.lower() or "at]" in text.lower():
        for match in _AT.finditer(text):
            before = _BEFORE_AT.search(text, max(0, match.start() - 64), match.start())
            after = _AFTER_AT.match(text, match.end())
            if before and after:
                yield before.start(), after.end()


def _open_stretches(text: str, taken: Sequence[Span]) -> Iterator[tuple[int, int]]:
    """The candidates without the spans ``taken``, which are in order; candidates that overlap are one stretch."""
    stretches: list[tuple[int, int]] = []
    for start, end in sorted(_candidates(text)):
        if stretches and start < stretches[-1][1]:
            start, end = stretches[-1][0], max(end, stretches.pop()[1])
        stretches.append((start, end))
    at = n = 0
    for start, end in stretches:
        at = max(at, start)
        while n < len(taken) and taken[n][0] < end:
            if at < taken[n][0]:
                yield at, taken[n][0]
            at = max(at, taken[n][1])
            n += 1
        if at < end:
            yield at, end


def _features(text: str, start: int, end: int) -> list[str]:
    """What a segment looks like as a whole, with the characters around it."""
    part = text[start:end]
    groups = re.findall("[0-9]+", part)
    digits = "".join(groups)
    marks = "".join(sorted(set(re.sub("[A-Za-z0-9]", "", part))))
    around = [("0" if c.isdigit() else "a" if c.isalpha() else c) for c in (text[max(0, start - 1):start], text[end:end + 1])]
    out = ["any", f"digits {min(len(digits), 20)}", f"marks {marks}", f"before {around[0]}", f"after {around[1]}",
           f"groups {'-'.join(str(len(g)) for g in groups[:6])}", f"first {'0' if part[0].isdigit() else 'a' if part[0].isalpha() else part[0]}"]
    if re.search("[A-Za-z]", part):
        out.append("letters" + " and at" * bool(_AT.search(part)) + " and dot" * bool(re.search(r"\.|dot|DOT", part)))
    elif 12 <= len(digits) <= 19:
        out.append(f"check digit {passes_luhn(digits)}")
    if groups:
        out.append(f"digits from {'0' if digits[0] == '0' else '1'} to {'0' if all(g[-1] == '0' for g in groups) else '9'}")
    if len(groups) == 4 and max(map(len, groups)) <= 3:
        out.append(f"four bytes {all(int(g) <= 255 for g in groups)}")
    return out


def _segments(text: str, start: int, end: int) -> tuple[list[int], Iterator[tuple[int, int, list[str]]]]:
    """Token edges of a stretch, and its candidate segments as edge numbers with features."""
    edges = [start + m.start() for m in _TOKEN.finditer(text[start:end])] + [end]
    opens = (i for i in range(len(edges) - 1) if text[edges[i]].isalnum() or text[edges[i]] in "+(")
    return edges, ((i, j, _features(text, edges[i], edges[j])) for i in opens
                   for j in range(i + 1, min(i + MAX_TOKENS + 1, len(edges))) if text[edges[j] - 1].isalnum())


class SpanModel:
    """Semi-Markov random field over typed segments; tokens outside any segment score zero."""

    def __init__(self) -> None:
        self.weights: dict[str, list[float]] = {}

    def _scores(self, features: Sequence[str]) -> list[float]:
        rows = [self.weights[f] for f in features if f in self.weights]
        return [sum(column) for column in zip(*rows)] if rows else [0.0] * len(KINDS)

    def best_spans(self, text: str, start: int, end: int) -> list[Span]:
        """The highest-scoring segmentation of one stretch."""
        edges, segments = _segments(text, start, end)
        # Segments come by their start, so a start's best score is final when its first segment arrives.
        best, came, done = [0.0] + [-math.inf] * (len(edges) - 1), [None] * len(edges), 0

        def settle(last: int) -> None:
            nonlocal done
            while done < last:
                done += 1
                if best[done - 1] >= best[done]:
                    best[done], came[done] = best[done - 1], None

        for i, j, features in segments:
            settle(i)
            scores = self._scores(features)
            kind = max(range(len(KINDS)), key=scores.__getitem__)
            if best[i] + scores[kind] > best[j]:
                best[j], came[j] = best[i] + scores[kind], (i, kind)
        settle(len(edges) - 1)
        found, j = [], len(edges) - 1
        while j > 0:
            if came[j] is None:
                j -= 1
            else:
                i, kind = came[j]
                found.append((edges[i], edges[j], KINDS[kind]))
                j = i
        return found[::-1]

    def fit(self, examples: Sequence[tuple[str, tuple[int, int], Span | None]], rounds: int = 12,
            rate: float = 0.3) -> SpanModel:
        """Raise the conditional likelihood of the examples' segmentations."""
        prepared = []
        for text, stretch, truth in examples:
            edges, segments = _segments(text, *stretch)
            segments = list(segments)
            prepared.append((len(edges), segments, truth and [
                n for n, (i, j, _) in enumerate(segments) if (edges[i], edges[j]) == truth[:2]], truth))
        squares: dict[str, list[float]] = {}
        for _ in range(rounds):
            for size, segments, right, truth in prepared:
                scores = [self._scores(features) for *_, features in segments]
                ahead, back = [0.0] + [-math.inf] * (size - 1), [-math.inf] * (size - 1) + [0.0]
                closing, opening = defaultdict(list), defaultdict(list)
                for (i, j, _), row in zip(segments, scores):
                    mass = _log_sum(row)
                    closing[j].append((i, mass))
                    opening[i].append((j, mass))
                for j in range(1, size):
                    ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + mass for i, mass in closing[j])])
                for i in range(size - 2, -1, -1):
                    back[i] = _log_sum([back[i + 1], *(back[j] + mass for j, mass in opening[i])])
                for n, ((i, j, features), row) in enumerate(zip(segments, scores)):
                    for kind, score in enumerate(row):
                        wanted = bool(right) and n in right and KINDS[kind] == truth[2]
                        slope = wanted - math.exp(ahead[i] + score + back[j] - ahead[-1])
                        if abs(slope) > 1e-3:
                            for feature in features:
                                total = squares.setdefault(feature, [1e-6] * len(KINDS))
                                total[kind] += slope * slope
                                row_of = self.weights.setdefault(feature, [0.0] * len(KINDS))
                                row_of[kind] += rate * slope / math.sqrt(total[kind])
        return self


def _log_sum(values: Sequence[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values)) if top > -math.inf else top


def spelling_examples(count: int = 1000, seed: int = 11) -> list[tuple[str, tuple[int, int], Span | None]]:
    """Made-up sentences, each with one stretch and the entity it holds, or none."""
    pick = random.Random(seed)

    def number(size: int) -> str:
        return str(pick.randrange(1, 10)) + "".join(str(pick.randrange(10)) for _ in range(size - 1))

    def card(valid: bool) -> str:
        body = number(15)
        last = next(d for d in "0123456789" if passes_luhn(body + d))
        return body + (last if valid else str((int(last) + pick.randrange(1, 10)) % 10))

    def grouped(digits: str, mark: str) -> str:
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))

    def between(first: int, most: int, mark: str) -> str:
        return f"{first}{mark}{first + pick.randrange(1, most)}"

    def name() -> str:
        return "".join(pick.choice("abcdefghiklmnoprstuv") for _ in range(pick.randrange(3, 9)))

    makers = [
        ("phone", lambda: f"({number(3)}) {number(3)}-{number(4)}"),
        ("phone", lambda: f"{number(3)}-{number(3)}-{number(4)}"),
        ("phone", lambda: f"({number(3)}) {number(3)} {number(4)}"),
        ("phone", lambda: f"00{number(2)} {number(2)} {number(3)} {number(4)}"),
        ("phone", lambda: f"{number(3)}.{number(3)}.{number(4)}"),
        ("phone", lambda: f"0{number(2)} {number(4)} {number(4)}"),
        ("phone", lambda: f"0{number(3)}{pick.choice(' /-')}{number(pick.randrange(6, 8))}"),
        ("phone", lambda: f"0{number(1)} {' '.join(number(2) for _ in range(4))}"),
        ("card", lambda: grouped(card(True), pick.choice("./_"))),
        ("email", lambda: f"{name()} (at) {name()} (dot) {pick.choice(['org', 'com'])}"),
        ("email", lambda: f"{name()}.{name()}[at]{name()}.{pick.choice(['org', 'com'])}"),
        ("email", lambda: f"{name()} @ {name()} . {pick.choice(['org', 'com'])}"),
        ("email", lambda: f"{name()} AT {name()} DOT {pick.choice(['org', 'com'])}"),
        ("ip", lambda: " . ".join(str(pick.randrange(256)) for _ in range(4))),
        (None, lambda: f"20{number(2)}-{pick.randrange(10, 13)}-{pick.randrange(10, 29)} 1{number(1)}:{number(2)}:{number(2)}"),
        (None, lambda: f"{number(3)},{number(3)},{number(3)}.{number(2)}"),
        (None, lambda: grouped(card(False), pick.choice(["", " ", "-", "."]))),
        (None, lambda: number(pick.randrange(7, 20))),
        (None, lambda: f"{number(1)}.{number(2)}.{number(2)}.{number(3)}.{number(2)}"),
        (None, lambda: " ".join(number(pick.randrange(1, 6)) for _ in range(pick.randrange(4, 9)))),
        (None, lambda: f"{number(3)}-{number(1)}-{number(4)}-{number(4)}-{number(1)}"),
        (None, lambda: ", ".join(between(pick.randrange(1, 900), 60, "-") for _ in range(pick.randrange(2, 5)))),
        (None, lambda: ", ".join(f"{pick.choice(['', '-'])}{number(pick.randrange(1, 3))}.{number(pick.randrange(3, 7))}" for _ in "xy")),
        (None, lambda: pick.choice([", ", " "]).join(str(pick.randrange(1900, 2030)) for _ in range(pick.randrange(2, 7)))),
        (None, lambda: pick.choice([" ", "  ", ", ", "; "]).join(f"{number(pick.randrange(1, 4))}.{number(pick.randrange(1, 3))}"
                                                          for _ in range(pick.randrange(3, 9)))),
        (None, lambda: " ".join(str(pick.randrange(1, 60) * 100) for _ in range(pick.randrange(3, 6)))),
        (None, lambda: pick.choice([" ", ", "]).join(number(2) for _ in range(pick.randrange(4, 9)))),
        (None, lambda: pick.choice([", ", " "]).join(between(pick.randrange(1900, 2020), 9, "-") for _ in range(2))),
        (None, lambda: f"{pick.randrange(10, 24)}:{number(2)}-{pick.randrange(10, 24)}:{number(2)}"),
    ]
    examples = []
    for n in range(count):
        kind, make = makers[n % len(makers)]
        entity, lead = make(), f"{name()} "
        text = f"{lead}{entity}{pick.choice(['', '.', ','])} {name()}"
        span = (len(lead), len(lead) + len(entity))
        stretch = next(((a, b) for a, b in _candidates(text)), span)
        examples.append((text, stretch, (*span, kind) if kind else None))
    return examples


def fitted_model() -> SpanModel:
    return SpanModel().fit(spelling_examples())


def find_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans with those the field adds, both in order."""
    base = pattern_spans(text or "")
    found = list(base)
    for start, end in _open_stretches(text or "", base):
        found += model.best_spans(text, start, end)
    return base, sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def listed(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def masked(text: str | None, spans: Sequence[Span]) -> str | None:
    """``text`` with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       model: SpanModel | None = None, with_row: bool = False) -> DataFrame:
    """Personal data of every row.

    Columns: ``id_col``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``
    (pattern matches); ``base_sha256`` of their ``kind:start:end`` list;
    ``spans``, the same list with the spans that the field adds; and
    ``masked_text``.  Positions count code points and ends are exclusive.
    Null texts hold nothing and stay null; repeated rows stay repeated.
    ``with_row`` adds the input row as the struct ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or fitted_model())
    kind = docs.schema[id_col].dataType.simpleString()

    def find(ids, texts):
        rows = []
        for key, text in zip(ids, texts):
            base, spans = find_spans(text, shared.value)
            counts = [sum(span[2] == kind for span in base) for kind in KINDS]
            rows.append((key, *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans),
                         masked(text, spans)))
        return zip(*rows)

    counts = ", ".join(f"n_{name} bigint" for name in KINDS)
    return map_rows(docs, [id_col, text_col], f"id {kind}, {counts}, base_sha256 string, spans string, "
                    "masked_text string", find, with_row).withColumnRenamed("id", id_col)
