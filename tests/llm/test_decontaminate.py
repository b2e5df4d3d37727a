"""Leaked benchmark questions, word for word and with other values."""

import random
from collections import defaultdict

from crashcast.llm.decontaminate import EDGES, NO_NAMES, UNITS, drop_leaking, find_leaks

QUESTION = "Yesterday Maria bought 12 apples and gave 5 of them to Peter, so how many apples does Maria have left now?"
OTHERS = QUESTION.replace("12", "40").replace("Peter", "Tom").replace(" 5 ", " 9 ")
SHORT = "Which river flows past the old mill?"
NAMED = "Tom buys 5 apples at the market and eats two."
LONG = ("A farmer keeps 30 sheep on the north field and 30 sheep on the south field, and each morning the youngest "
        "child counts all of them twice before the gate is opened and the dogs lead them to the river.")
FILLER = "The committee met again in spring and discussed the budget for new roads without any result. "


def test_leaks_are_found_and_other_texts_are_not(spark):
    texts = {
        1: FILLER * 3 + QUESTION + " " + FILLER,
        2: FILLER + OTHERS.replace("Maria", "Aisha"),
        # The same person must stay the same person: here one name became two.
        3: FILLER + OTHERS.replace("Maria bought", "Aisha bought").replace("Maria have", "Lena have"),
        4: FILLER * 20,
        5: "He asked which river flows past the old mill and left.",
        6: "Maria bought 12 apples. " + FILLER,
        7: None,
        8: "",
        # Openers may be names, and a copy may stand in the middle of a sentence or in lower case.
        9: FILLER + "Anna buys 7 apples at the market and eats two.",
        10: "And then " + NAMED,
        11: FILLER + QUESTION.lower(),
        # One of two equal numbers was changed in a long copy.
        12: LONG.replace("30", "31", 1),
        # Different numbers may become equal.
        13: FILLER + QUESTION.replace("12", "7").replace(" 5 ", " 7 "),
        14: "That river flows past the old mill. This market sells apples and Tom eats two.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = [(1, QUESTION), (2, SHORT), (3, None), (4, ""), (5, NAMED), (6, LONG)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True, (5, 2): False, (9, 5): True, (10, 5): False, (11, 1): False,
                     (12, 6): True, (13, 1): True}
    assert sorted(r["doc_id"] for r in drop_leaking(docs, benchmark).collect()) == [3, 4, 6, 7, 8, 14]
    assert drop_leaking(docs, benchmark.limit(0)).count() == len(texts)


def read_slowly(text):
    """Every word as (lower-case word, placeholder or None, whether the placeholder is unsure)."""
    words, opens = [], True
    for word in (text or "").split():
        bare = word.strip(EDGES)
        kind = ("number" if any(c.isdigit() for c in bare) else "unit" if bare in UNITS else
                "name" if bare[:1].isupper() and not bare.isupper() and bare.lower() not in NO_NAMES else None)
        words.append((bare.lower(), kind, kind == "name" and opens))
        opens = word[-1] in ".!?:|" or not bare
    return words


def forms_slowly(window):
    """A window's words, and its templates with their slot values."""
    forms = {("words", *(w for w, _, _ in window)): [w if k else None for w, k, _ in window]}
    for opener_named in (False, True):
        slots = [bool(k) and (opener_named or not unsure) for _, k, unsure in window]
        if 0 < sum(slots) <= len(window) / 2:
            key = tuple((k,) if s else w for s, (w, k, _) in zip(slots, window))
            forms[key] = [w if s else None for s, (w, _, _) in zip(slots, window)]
    return forms


def leaks_slowly(text, item, least=13):
    """Compare every window of a text with every window of an item."""
    doc, asked, places = read_slowly(text), read_slowly(item), defaultdict(lambda: (set(), set(), set()))
    size = min(8, len(asked))
    for a in range(len(asked) - size + 1 if asked else 0):
        wanted = forms_slowly(asked[a:a + size])
        for d in range(len(doc) - size + 1):
            for form, values in forms_slowly(doc[d:d + size]).items():
                if form in wanted:
                    every, as_is, filled = places[d - a]
                    every.update(range(d, d + size))
                    if form[0] == "words":
                        as_is.update(range(d, d + size))
                    filled.update((i, v) for i, v in zip(wanted[form], values) if i and v)
    found = set()
    for every, as_is, filled in places.values():
        counted = every if len({i for i, _ in filled}) == len(filled) else as_is
        if len(counted) >= min(len(asked), least):
            found.add((min(counted), len(counted), any(i != v for i, v in filled)))
    return found


def test_equals_a_comparison_of_all_windows(spark):
    chosen = random.Random(4)
    items = {1: QUESTION, 2: SHORT, 3: NAMED, 4: LONG}
    changes = {"Maria": ["Aisha", "maria", "Lena"], "12": ["3", "12"], "Tom": ["Anna", "Peter"], "30": ["8", "31"],
               "apples": ["pears", "apples"], "Which": ["which", "That"], "5": ["6", "5"], "field,": ["field.", "hill"]}
    texts = {}
    for i in range(60):
        words = items[1 + i % 4].split()
        words = [chosen.choice(changes[w]) if w in changes and chosen.random() < 0.5 else w for w in words]
        if i % 5 == 0:
            words.insert(chosen.randrange(len(words)), "Well.")
        texts[i] = chosen.choice(["", "So then ", FILLER]) + " ".join(words) + " " + FILLER
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start"], r["matched"], r["reworded"]) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(d, i, *leak) for d, text in texts.items() for i, item in items.items() for leak in leaks_slowly(text, item)}
    assert 20 < len(found) < 100


def test_odd_documents(spark, odd_docs, odd_rows, no_docs):
    benchmark = spark.createDataFrame([(1, odd_rows[0][1])], "item_id long, text string")
    kept = drop_leaking(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == len(odd_rows) - 3
    assert {r["text_hash"] for r in kept.collect()} == {"own text_hash"}
    assert find_leaks(no_docs, benchmark).count() == drop_leaking(no_docs, benchmark).count() == 0
