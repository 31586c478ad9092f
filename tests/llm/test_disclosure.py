"""Personal data against the patterns run in Python. All texts and identifiers are made up."""
import random
import re

from backcast.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if good:
                out.append((order, m.start(), m.end()))
    return out


def odd_texts():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@x.org", ".", "-", "_", "%", " ", "é😀", "1", "25", "256", "4111 1111 1111 1111", "+1 (555) 010-9999",
              "10.0.0.1", "007.1.2.3", "+", "(", ")", "\n", "ann@mail.example"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([3, 12, 40]))) for _ in range(400)]
    return [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "x" * 5000, "1" * 5000, "a@b" + ".c" * 5000, "10.0.0.1 " * 3000, *texts]


def test_identifiers_are_those_of_the_patterns(docs_of):
    texts = odd_texts()
    rows = disclosure.span_lists(docs_of(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.found if s.order < 4] == plain_spans(texts[row.doc_id]), repr(texts[row.doc_id])[:200]


def test_a_term_seen_only_with_an_identifier_is_removed(docs_of):
    named = [f"{place} Zebulon writes from zeb@mail.example about the weather" for place in ("Today", "Often", "Never", "Later")]
    other = [f"The weather about {i} writes from nowhere" for i in range(200)]
    copies = ["Quietly Marigold writes from mari@mail.example about the weather"] * 50  # one surrounding, however often
    texts = named + other + copies + [None]
    docs = docs_of(texts)
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs).collect()}
    assert [clean[i] for i in range(4)] == [f"{p}  writes from <EMAIL> about the weather" for p in ("Today", "Often", "Never", "Later")]
    assert [clean[i] for i in range(4, 204)] == other
    assert clean[204] == "Quietly Marigold writes from <EMAIL> about the weather"
    assert clean[254] is None and disclosure.sanitised(docs).columns == docs.columns


def test_short_and_distant_names_are_removed(docs_of):
    rng = random.Random(3)
    filler = lambda: " ".join(rng.choices(["rain", "harbour", "of", "the", "old", "wind", "sea"], k=60))
    footer = "\nSent from the old harbour by the sea and the wind of the rain, of the old sea: li@mail.example"
    texts = [f"Li {filler()}{footer}" for _ in range(5)] + [f"{filler()} sent from by and" for _ in range(200)]
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs_of(texts)).collect()}
    assert [clean[i] for i in range(205)] == [t.replace("Li ", " ").replace("li@mail.example", "<EMAIL>") for t in texts]


def test_overlapping_identifiers_leave_no_rest(docs_of):
    texts = ["call +4111 1111 1111 111 or +1 555 010 9999.", "😀 10.0.0.1@mail.example and 10.0.0.1"]
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs_of(texts)).collect()}
    assert clean[1] == "😀 <EMAIL> and <IP>" and not re.search("[0-9]{3}", clean[0])


def test_an_empty_table_gives_no_rows(docs_of):
    assert disclosure.span_lists(docs_of([])).count() == 0 and disclosure.sanitised(docs_of([])).count() == 0
