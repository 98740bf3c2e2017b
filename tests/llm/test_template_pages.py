"""Pages of one template, which fill buckets without being near duplicates.

All texts are made up for the tests."""

import random


from trendscope.llm import near_duplicates


def groups_by_comparing_all(docs, words, percent):
    """Component of each document by comparing every pair."""
    sets, labels = {}, {i: i for i, _ in docs}
    for i, text in docs:
        found = text.split()
        sets[i] = set(zip(*(found[k:] for k in range(words))))

    def root(x):
        while labels[x] != x:
            x = labels[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                labels[high] = low
    return {i: root(i) for i in labels}


def template_pages(n, chance):
    template = [f"t{i}" for i in range(200)]
    pages = [(i, " ".join(template + [f"own{i}_{k}" for k in range(chance.choice([12, 20, 30, 42, 43, 44, 45]))])) for i in range(n)]
    return pages + [(n + i, pages[i][1] + " a few more words") for i in range(0, n, 20)]


def test_pages_of_a_template_are_grouped_as_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 5)
    docs = template_pages(240, random.Random(8))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert dict(near_duplicates.near_duplicate_groups(table, 2).select("doc_id", "component_id").collect()) == groups_by_comparing_all(docs, 2, 80)


def test_similar_sets_meet_and_template_pages_do_not(spark):
    chance = random.Random(9)
    pairs = [(i, f"{' '.join(chance.sample([f'w{k}' for k in range(60)], 55))}") for i in range(60)]
    table = spark.createDataFrame(pairs, "doc_id long, text string")
    met = {tuple(r) for r in near_duplicates.rarely_met(table.selectExpr("*", "doc_id label"), 1, 80).collect()}
    sets = {i: set(text.split()) for i, text in pairs}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and similar <= met

    pages = [(i, " ".join([f"t{k}" for k in range(200)] + [f"own{i}_{k}" for k in range(45)])) for i in range(300)]
    table = spark.createDataFrame(pages, "doc_id long, text string")
    assert near_duplicates.rarely_met(table.selectExpr("*", "doc_id label"), 1, 80).count() == 0
