import random

import xxhash

from quarry.llm import simhash

SCHEMA = "doc_id bigint, text string, component_id string"    # the last column clashes with one of the result


def slow_fingerprint(text):
    words, word = [], ""
    for c in text or "":
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    words += [word] * bool(word)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    name = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 3 and name[a] < name[b]:
                    name[b], changed = name[a], True
    return name


def made_up_texts():
    r = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(r.choices(words, k=r.randint(1, 300))) for _ in range(40)]
    edited = []
    for text in base * 4:
        parts = text.split()
        for _ in range(r.randint(0, 3)):
            parts[r.randrange(len(parts))] = r.choice(words)
        edited.append(" ".join(parts))
    return base + edited + [None, "", " \n", "One", "ONE", "two words", "Ü ü Ü", "x" * 50000, "a b c d e f"]


def test_components_equal_those_of_comparing_all_pairs(spark):
    rows = [(i * 3, t, "x") for i, t in enumerate(made_up_texts())]
    got = {r.doc_id: (r.simhash % 2**64, r.component_id)
           for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [(d, slow_fingerprint(t)) for d, t, _ in rows]
    names = slow_components(prints)
    assert got == {d: (p, names[d]) for d, p in prints}
    assert len(set(names.values())) < len(rows) - 50


def test_large_shards_dealt_out_in_parts_lose_no_link(spark):
    r = random.Random(2)
    start = r.getrandbits(64)
    values = {start ^ sum(1 << b for b in r.sample(range(64), 5)) for _ in range(150)} | {r.getrandbits(64) for _ in range(50)}
    table = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "simhash bigint")
    prints = [(v, v) for v in sorted(values)]

    def groups(links):
        name = {v: v for v in values}
        for _ in values:
            for a, b in links:
                name[a] = name[b] = min(name[a], name[b])
        return name

    for size in (simhash.SHARD, 7):
        links = [(x.a % 2**64, x.b % 2**64) for x in simhash.near_links(table, 3, size).collect()]
        assert groups(links) == slow_components(prints)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(4, text, "a"), (2, text, "b"), (9, "other words here", "c"), (9, "other words here", "c"),
            (None, text, "d"), (None, "alone and without id", "e"), (5, "", None), (6, None, None)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(kept.collect(), key=str) == sorted([
        (2, text, "b"), (5, "", None), (9, "other words here", "c"), (None, text, "d"), (None, "alone and without id", "e")], key=str)
    assert simhash.keep_one_of_each(spark.createDataFrame([], SCHEMA)).collect() == []
