import os
import random

import numpy as np
from saletide.llm.near_duplicates import drop_near_duplicates, near_duplicate_documents, near_duplicate_groups
from saletide.llm.near_vectors import near_duplicate_embeddings, near_vector_groups


def components(ids, linked):
    """Smallest id reachable from each id, by plain search."""
    left, found = set(ids), {}
    for i in sorted(ids):
        if i in left:
            reach, todo = {i}, [i]
            while todo:
                new = {x for x in left if linked(todo[-1], x)} - reach
                todo.pop()
                reach |= new
                todo += new
            left -= reach
            found |= dict.fromkeys(reach, i)
    return found


def shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_documents_equal_comparing_all_pairs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = {r.doc_id: shingles(r.text, 3) for r in spark.read.parquet(root + "/documents.parquet").collect()}
    common = lambda a, b: 100 * len(docs[a] & docs[b]) >= 85 * len(docs[a] | docs[b]) > 0
    expected = components(docs, common)
    found = near_duplicate_documents(spark, root).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(v) for k, v in docs.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_group_of_edited_copies_is_one_component(spark):
    pick = random.Random(5)
    base = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(1200):
        words = list(base)
        words[pick.randrange(200)] = f"edit{i}"
        rows.append((i + 10, " ".join(words)))
    rows += [(5000 + i, " ".join(pick.sample(base, 60))) for i in range(20)]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found[i + 10] for i in range(1200)} == {10}
    assert all(found[5000 + i] == 5000 + i for i in range(20))


def test_odd_texts(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n", "a"), (4, "One two", "a"), (5, "one\ttwo", "b"), (6, "one", "b"),
            (7, "same row here again now yes", "c"), (7, "same row here again now yes", "c"), (8, "x" * 200_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == {(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True),
                     (7, 2, 7, True), (8, 1, 8, True)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_embeddings_equal_comparing_all_pairs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(root + "/embeddings.parquet").collect()
    units = np.array([r.embedding for r in rows], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = [r.vec_id for r in rows]
    at = {v: i for i, v in enumerate(ids)}
    expected = components(ids, lambda a, b: linked[at[a], at[b]])
    found = near_duplicate_embeddings(spark, root).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        v: (int(linked[i].sum()), expected[v]) for i, v in enumerate(ids)}


def test_most_links_are_found_across_many_cells(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(3000, 32))
    near = base + rng.normal(size=base.shape) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, near]))]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    units = np.vstack([base, near])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    exact = int((units @ units.T >= 0.95).sum()) - len(units)
    links = sum(r.n_links for r in found.collect())
    assert 0.97 * exact <= links <= exact


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [0.0, 0.0], 1), (4, None, 1), (5, [1.0, None], 1), (6, [nan, 1.0], 1),
            (7, [inf, 1.0], 1), (8, [], 1), (9, [1.0], 1), (10, [0.0, 1e-200], 1), (10, [0.0, 1e-200], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in near_vector_groups(vectors).collect())
    assert found == [(1, 2, 1), (2, 2, 1), *((i, 0, i) for i in range(3, 9)), (9, 2, 1), (10, 1, 10), (10, 1, 10)]
    assert near_vector_groups(vectors.limit(0)).collect() == []
