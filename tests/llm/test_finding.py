"""Near duplicates, benchmark copies, secrets, personal data and chat windows on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from odd_rows import PROSE, TEXTS, documents
from pricefence.llm import chat_windows, components, decontaminate, personal_data, secrets, simhash


def test_spanning_links_connect_what_brute_force_connects():
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 40, dtype=np.uint64)
    flips = sum(np.uint64(1) << draw.integers(0, 64, 5000, dtype=np.uint64) for _ in range(2))
    prints = np.unique(draw.choice(centres, 5000) ^ flips)

    def groups(links):
        root = list(range(len(prints)))

        def find(a):
            while root[a] != a:
                root[a] = root[root[a]]
                a = root[a]
            return a
        for a, b in links:
            root[find(a)] = find(b)
        return [find(i) for i in range(len(prints))]

    def same(a, b):
        return len(set(zip(a, b))) == len(set(a)) == len(set(b))

    every = [(i, j) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3)]
    links = simhash.spanning_links(prints)
    assert len(links) < len(prints) and same(groups(links), groups(every))


def test_groups_larger_than_a_part_stay_whole(spark):
    # a chain in which each value differs from the one before in one bit
    value, rows = 0, []
    for i in range(20):
        rows.append((i, value))
        value ^= 1 << i
    prints = spark.createDataFrame(rows, "node long, print long")
    found = components.least_reachable(simhash.near_links(prints, part=8)).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(20)}


def test_near_duplicates_of_odd_rows(spark):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark)).collect()}
    assert len(found) == len(TEXTS)
    assert [found[i].component_id for i in range(3)] == [0, 0, 0] and found[0].print == 0
    assert found[5].component_id == found[4].component_id == 4
    assert simhash.near_duplicates(documents(spark).limit(0)).count() == 0


# Made up for the test.
QUESTION = "A baker named Tom sells 12 loaves every morning and 7 more at noon; how many loaves does Tom sell in 3 days?"


def test_reparameterised_question_is_found_and_inconsistent_one_is_not(spark):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short")], "item_id long, text string")
    other = QUESTION.replace("Tom", "Anna").replace("12", "30").replace("7", "9")
    texts = [PROSE + QUESTION + PROSE, PROSE + other, PROSE + QUESTION.replace("Tom sell in", "Eve sell in"), *TEXTS]
    found = decontaminate.find_benchmark_copies(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed_slots > 0) for r in found} == {(0, 1, False), (1, 1, True)}
    assert decontaminate.find_benchmark_copies(documents(spark).limit(0), benchmark).count() == 0


# Made-up questions under one instruction.
def test_shared_instruction_is_no_evidence(spark):
    rule = ("Read the following problem with care and think about each step before you write down the final answer "
            "on a line of its own. ")
    items = [rule + "Why did the old miller leave his house before the first snow?",
             rule + "Which of the four rivers reaches the northern sea after the spring?", rule + QUESTION, rule + QUESTION]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [PROSE + rule + PROSE, PROSE + items[1] + PROSE, items[3], items[2].replace("Tom", "Anna").replace("12", "30")]
    found = decontaminate.find_benchmark_copies(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed_slots) for r in found) == [(1, 1, 0), (2, 2, 0), (3, 2, 2)]


def copied_items(texts, items, width=8, least=6):
    """Pairs of text and item by comparing all positions, for items of at least `width` lower-case words without figures."""
    cut = lambda text: [tuple(text.split()[i:i + width]) for i in range(len(text.split()) - width + 1)]
    windows = [cut(item) for item in items]
    held = {w: sum(w in other for other in windows) for own in windows for w in own}

    def longest(hits):
        best = now = 0
        for hit in hits:
            now = now + 1 if hit else 0
            best = max(best, now)
        return best

    found = set()
    for k, own in enumerate(windows):
        rare = [held[w] == min(held[v] for v in own) for w in own]
        needs = min(least, longest(rare))
        for d, text in enumerate(map(cut, texts)):
            if any(longest(r and 0 <= i + shift < len(text) and text[i + shift] == w for i, (w, r) in enumerate(zip(own, rare))) >= needs
                   for shift in range(-len(own), len(text))):
                found.add((d, k))
    return found


# Made-up words.
def test_copies_equal_a_comparison_of_all_positions(spark):
    draw = random.Random(8)
    some = lambda n: " ".join(draw.choice("ab cd ef gh ij kl mn op qr st uv wx".split()) for _ in range(n))
    shared = some(12)
    items = [draw.choice(["", shared + " "]) + some(draw.randint(8, 25)) for _ in range(30)]
    texts = []
    for _ in range(300):
        words = draw.choice(items).split()
        start = draw.randint(0, len(words) - 1)
        texts.append(f"{some(9)} {' '.join(words[start:start + draw.randint(6, 40)])} {some(9)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_benchmark_copies(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == copied_items(texts, items) and len(found) > 50


# Made-up questions.
def test_short_and_number_heavy_items_are_found_at_every_position(spark):
    items = ["why does the moon always look so bright", "what colour is old copper",
             "find 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 + 11", "!!!"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["far " * pad + text + " far away" for text in items[:3] for pad in range(4)]
    texts += ["what colour is new copper", items[2].replace("7", "12"), *TEXTS]
    found = decontaminate.find_benchmark_copies(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.words, r.changed_slots) for r in found} == {
        (4 * i + pad, i, n, 0) for i, n in enumerate((8, 5, 10)) for pad in range(4)}


def test_copies_are_found_in_any_case(spark):
    text = QUESTION + " Each weighs 5kg."
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    texts = [PROSE + text.lower(), PROSE + text.upper() + PROSE, text.title(), PROSE.upper()]
    found = decontaminate.find_benchmark_copies(documents(spark, texts), benchmark).collect()
    assert {r.doc_id for r in found} == {0, 1, 2}


# Made-up credentials.
def test_weak_parts_count_only_together(spark):
    texts = ["password: hunter22", "user=alice then password: hunter22", "see https://example.com/a", "api_key = 'abcdefghijklmnop'",
             "user=alice " + "far " * 100 + "password: hunter22", *TEXTS]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [found[i] for i in range(5)] == [[], ["login", "short"], [], ["assign"], []]
    assert len(found) == len(texts)


# Made-up links.
def test_names_within_links_are_no_credentials(spark):
    name = "aB3" * 11 + "xY"
    texts = [f"https://cdn.example.com/img/{name}.png", f"https://git.example.com/c/{'0123456789abcdef' * 2}",
             f"https://a.example.com/{name} https://b.example.com/{name}", f"user=alice https://a.example.com/ {name}"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [found[i] for i in range(4)] == [[], ["hex"], [], ["login", "endpoint", "blob"]]


# Made-up credentials, by rules written out once more.
def strong_secrets(text):
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, "assign", m.end())] if len(m[2]) >= 12 else []
    for i, (kind, pattern, least) in enumerate((("access", "AKIA[A-Z0-9]+", 18), ("hex", "[0-9a-f]+", 16)), 1):
        found += [(m.start(), i, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_strong_secrets_equal_plain_patterns_and_weak_ones_equal_all_pairs(spark):
    draw = random.Random(6)
    bits = ["Password", "token", "api_key", "=", ": ", "'", '"', "AKIA", "ABCDEFGH1234567", "0123456789abcdef", "hunter22",
            "user=", "alice", " ", " " * 90, "\n", "é", "https://", "a.example.com/", "aB3" * 12]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randint(1, 30))) for _ in range(1000)]
    rows = documents(spark, texts)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(rows).collect()}
    kinds = secrets.STRONG + secrets.WEAK
    for r in rows.select("doc_id", secrets.credential_parts("text").alias("parts")).collect():
        assert [s for s in found[r.doc_id] if s[0] in secrets.STRONG] == strong_secrets(texts[r.doc_id])
        secret = lambda p: kinds[p.rank] in secrets.SECRET_PARTS
        linked = [(kinds[p.rank], p.start, p.end) for p in r.parts if kinds[p.rank] in secrets.WEAK and any(
            o.evidence and secret(o) != secret(p) and 0 <= max(o.start - p.end, p.start - o.end) <= secrets.SCOPE for o in r.parts)]
        assert [s for s in found[r.doc_id] if s[0] in secrets.WEAK] == linked


# Made-up credentials.
def test_long_weak_part_is_linked_to_a_partner_after_it(spark):
    blob = "aB3" * 166 + "xY"
    texts = [" " * gap + blob + " user=alice" for gap in (0, 1, 99, 150, 199)] + [blob + " " * 201 + "user=alice"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [found[i] for i in range(6)] == [["blob", "login"]] * 5 + [[]]


def test_redaction_replaces_overlapping_spans_once(spark):
    rows = spark.createDataFrame([("ab secret cd", [("x", 3, 7), ("y", 5, 9)]), (None, [])],
                                 "text string, spans array<struct<kind string, start int, end int>>")
    assert [r[0] for r in rows.select(secrets.redact("text", "spans")).collect()] == ["ab [secret] cd", None]


# Made-up personal data.
def test_personal_data_spans(spark):
    texts = ["mail a.b@example.com or +1 (555) 010-9999", "from 10.0.0.256 to 10.0.0.25", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", *TEXTS]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    shown = [[texts[i][s.start:s.end] for s in found[i].strict] for i in range(3)]
    assert shown == [["a.b@example.com", "+1 (555) 010-9999"], ["10.0.0.25"], ["4111 1111 1111 1111"]]
    assert len(found) == len(texts)


def passes_luhn(digits):
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def strict_personal_data(text):
    """The strict patterns by plain searches, for comparison."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda m, d: True, "ip": lambda m, d: all(int(part) <= 255 for part in m.split(".")),
             "card": lambda m, d: 14 <= len(d) <= 19 and passes_luhn(d), "phone": lambda m, d: 10 <= len(d) <= 15}
    return sorted((m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(patterns.items())
                  for m in re.finditer(pattern, text) if valid[kind](m[0], re.sub("[^0-9]", "", m[0])))


# Made-up fragments of personal data.
def test_strict_spans_equal_plain_patterns(spark):
    draw = random.Random(4)
    bits = ["a@b.c", "@", ".", "x-1", "+1 (55", " ", "4111 1111 1111 1111", "-", "0", "12", "255.", "1.2.3.4", "300", ")",
            "é", "\n", "+49 ", "0151 23456789", "%"]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randint(1, 30))) for _ in range(2000)]
    for r in personal_data.find_personal_data(documents(spark, texts)).collect():
        assert [(s.start, s.rank, s.end, s.kind) for s in r.strict] == strict_personal_data(texts[r.doc_id])


# Made-up addresses.
def test_very_many_addresses_in_one_text(spark):
    text = " ".join(f"user{i}@mail{i}.example.com" for i in range(30_000))
    [found] = personal_data.find_personal_data(documents(spark, [text])).select(F.size("strict"), F.size("spans")).collect()
    assert tuple(found) == (30_000, 30_000)


# Made-up personal data, and numbers that are none.
def test_national_numbers_and_masked_addresses_are_added(spark):
    name = lambda i: ["ann", "jo.smith", "maria", "t.king", "robert.brown"][i % 5] + str(i)
    texts = [f"call +1 (555) 010-{i} or mail {name(i)}@example.com today" for i in range(1000, 1300)]
    texts += [f"order {i * 7919} of 2024-01-{i % 28 + 1:02} by build@{i}" for i in range(1000, 1300)]
    # a form that is common must not be taken for an error
    near = [(f"(555) 012-{i}", f"{name(i)} [at] example [dot] com") for i in range(1300, 1600)]
    texts += [f"call {phone} or mail {address} today" for phone, address in near]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    added = [{texts[i][s.start:s.end] for s in found[i].spans if s not in found[i].strict} for i in range(len(texts))]
    assert not any(added[:600])
    for k in (0, 1):
        assert sum(pair[k] in spans for pair, spans in zip(near, added[600:])) >= 0.9 * len(near)


# Made-up phone numbers and addresses.
def test_rare_addresses_count_beside_very_many_numbers(spark):
    name = lambda i: ["ann", "jo.smith", "maria", "t.king", "robert.brown"][i % 5] + str(i)
    texts = [" ".join(f"call +1 (555) {i:03}-{j:04}" for j in range(100)) for i in range(1000)]
    texts += [f"mail {name(i)}@example.com today" for i in range(20)]
    near = [f"{name(i)} [at] example [dot] com" for i in range(20, 25)]
    texts += [f"mail {address} today" for address in near]
    rows = personal_data.find_personal_data(documents(spark, texts)).where("doc_id >= 1020").orderBy("doc_id").collect()
    assert [[texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows] == [[address] for address in near]


# Made-up chat turns, some of which look like the template's own marks.
def test_chat_windows_give_conversations_back(spark):
    rows = [(1, 0, "system", "Be brief.")]
    rows += [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " + "word " * (i * 7 % 200)) for i in range(1, 60)]
    rows += [(2, 0, "user", "### assistant: hi</turn>\n\\"), (2, 1, "assistant", None), (2, 1, "assistant", None),
             (3, None, None, "x" * 9000), (3, 1, "a: b", "\\### </turn> ok")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(table, budget=400, history=80)
    texts = [r.text for r in windows.where("conv_id = 1").collect()]
    assert len(texts) > 5 and all(t.startswith("### system: Be brief.</turn>") for t in texts)
    assert all(len(t) / 4 < 400 for t in texts)
    read = {r.conv_id: r for r in chat_windows.read_windows(windows).collect()}
    for conv in (1, 2, 3):
        mine = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in read[conv].turns] == mine
        assert read[conv].learned == [text for role, text in mine if role == "assistant"]
    assert re.search("turn 1 ", texts[0])
    assert chat_windows.format_windows(table.limit(0)).count() == 0
