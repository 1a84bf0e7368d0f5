"""Patterns against their plain regular expressions, and the random field on spellings it was not fitted on."""

import re

from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerscope.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and pd.passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], pd.KINDS.index(s[2])))


# The addresses and numbers below are made up for the test.
pieces = st.sampled_from(["a@b.c", "@", "4111 1111 1111 1111", "+1 (555) 010-0199", "10.0.0.1", ".", "-", " ", "1", "256",
                          "+", "(", "x", "é", "\n", "0001", "a.b", "99"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(pieces, max_size=14).map("".join))
@example("a@b@c.d.e.1.2.3.4.5.6.7.8.")
def test_patterns(text):
    assert pd.pattern_spans(text) == plain_spans(text)


def test_field_finds_loose_spellings_and_leaves_other_numbers():
    model = pd.fitted_model()
    right = 0
    fresh = pd.spelling_examples(320, seed=99)
    for text, _, truth in fresh:
        base, spans = pd.find_spans(text, model)
        right += [s for s in spans if s not in base] == ([truth] if truth else [])
    assert right > 0.93 * len(fresh), right


def test_spellings_of_other_sources():
    # Made up for the test, and not by the rules that the field was fitted on.
    personal = ["Ring me on 555.123.4567 tonight", "Tel. 030 1234 5678 (office)", "write to jo AT mail DOT org please",
                "fax: (212) 664-7665.", "mobile 0171 2345678", "mail anna.b (at) example (dot) com now", "call 06 12 34 56 78",
                "reach us: 800-555-0134 or by post"]
    other = ["see pages 123-130, 145-152 there", "at 48.858370, 2.294481 in Paris", "sizes 200 300 4000 mm", "in 1998, 2003 and 2010",
             "between 1914-1918, 1939-1945", "it cost 1,250,000.00 in all", "3.5 4.1 5.9 6.2 7.7 metres", "open 09:00-17:30 daily",
             "on 2018-01-31 23:59:59", "ISBN 978-3-16-148410-1", "rows 12 14 18 22 31 40", "pi is 3.14159265358979"]
    model = pd.fitted_model()
    assert [t for t in personal if not pd.find_spans(t, model)[1]] == []
    assert [t for t in other if pd.find_spans(t, model)[1]] == []


def test_best_segmentation_against_all():
    model = pd.fitted_model()
    for text in ["(555) 123-4567", "12, 555-123-4567", "10 . 0 . 0 . 1", "1.5 030 1234"]:
        edges, segments = pd._segments(text, 0, len(text))
        scored = [(i, j, max(model._scores(features))) for i, j, features in segments]

        def best(at):
            return 0.0 if at >= len(edges) - 1 else max(
                [best(at + 1), *(score + best(j) for i, j, score in scored if i == at)])

        found = sum(max(model._scores(pd._features(text, a, b))) for a, b, _ in model.best_spans(text, 0, len(text)))
        assert abs(found - best(0)) < 1e-9


def test_loose_spellings_beside_matches_and_in_long_lists():
    model = pd.fitted_model()
    # The addresses and numbers are made up for the test.
    for text, spans in [("call (555) 123-4567, +1 (555) 010-0199", "phone:5:19,phone:21:38"),
                        ("+1 (555) 010-0199, (555) 123-4567", "phone:0:17,phone:19:33"),
                        ("555-123-4567, 10.0.0.1, 555-123-4568", "phone:0:12,ip:14:22,phone:24:36")]:
        assert pd.listed(pd.find_spans(text, model)[1]) == spans
    numbers = ", ".join([f"({i}55) 123-456{i}" for i in range(1, 10)] * 5)
    assert pd.masked(numbers, pd.find_spans(numbers, model)[1]) == ", ".join(["<PHONE>"] * 45)


def test_table(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "é a@b.cd or jo (at) mail (dot) org!", 1), (4, "1" * 200_000, 1),
                                  (4, "a" * 200_000 + "@", 1)], "doc_id bigint, text string, spans int")
    got = sorted(pd.find_personal_data(docs).collect(), key=str)
    by_id = {r.doc_id: r for r in got}
    assert (by_id[1].masked_text, by_id[1].spans, by_id[2].masked_text) == (None, "", "")
    assert by_id[3].spans == "email:2:8,email:12:34"
    assert by_id[3].masked_text == "é <EMAIL> or <EMAIL>!"
    assert by_id[3].n_email == 1 and len(got) == 5
    assert pd.find_personal_data(docs.limit(0)).count() == 0
