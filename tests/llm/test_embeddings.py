"""Near-duplicate embeddings against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from studyscope.llm import embeddings

SCHEMA = "vec_id long, label int, embedding array<float>, home int, node string"


def plain_groups(rows, min_cosine=0.98):
    """``(vec_id, n_links, component_id)`` of every row, by comparing all pairs."""
    def direction(vector):
        if not vector or any(x is None or not np.isfinite(x) for x in vector) or not any(vector):
            return None
        v = np.array(vector, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [direction(vector) for _, _, vector in rows]
    links = [[j for j in range(len(rows)) if j != i and rows[i][1] is not None and rows[i][1] == rows[j][1]
              and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
              and units[i] @ units[j] >= min_cosine] for i in range(len(rows))]
    found, component = [], {}
    for i in range(len(rows)):
        if i not in component:
            group, ahead = {i}, [i]
            while ahead:
                new = set(links[ahead.pop()]) - group
                group |= new
                ahead += new
            component |= dict.fromkeys(group, min(rows[j][0] for j in group))
        found.append((rows[i][0], len(links[i]), component[i]))
    return sorted(found)


def near(rng, vector, cosine):
    """A made-up vector at about this cosine from another one."""
    noise = rng.normal(size=len(vector))
    noise -= noise @ vector * vector / (vector @ vector)
    return cosine * vector / np.linalg.norm(vector) + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)


def made_up_vectors(rng, size):
    """Loose vectors, chains of neighbours, a large group of copies and one of near copies."""
    found = [rng.normal(size=size) for _ in range(150)]
    for i in range(60):
        found.append(near(rng, found[i], rng.choice([0.97, 0.979, 0.981, 0.99, 0.999])))
    for _ in range(40):
        found.append(near(rng, found[-1], 0.985))
    found += [found[0]] * 50 + [near(rng, found[1], 0.9985) for _ in range(150)] + [3.5 * found[2]]
    return found


@pytest.mark.parametrize("block_rows", [embeddings.BLOCK_ROWS, 20])
@pytest.mark.parametrize("size", [3, 24])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_rows, size):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(size)
    rows = [(int(i), int(rng.integers(2)), [float(np.float32(x)) for x in v])
            for i, v in zip(rng.permutation(1000), made_up_vectors(rng, size))]
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size,
           [1.0] * (size + 1), [2.0] * (size + 1), [1e-30] * size, [1e30] * size]
    rows += [(2000 + i, 1, v) for i, v in enumerate(odd)]
    rows += [(3000, None, rows[0][2]), (3001, None, rows[0][2]), rows[5], (rows[6][0], rows[6][1], rows[7][2])]
    docs = spark.createDataFrame([(i, label, v, 1, "x") for i, label, v in rows], SCHEMA)
    found = embeddings.near_duplicates(docs.repartition(5)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == plain_groups(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_an_empty_table_and_a_single_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert embeddings.near_duplicates(empty).collect() == []
    one = spark.createDataFrame([(5, 1, [1.0, 2.0], 0, "")], SCHEMA)
    assert [tuple(r) for r in embeddings.near_duplicates(one).collect()] == [(5, 0, 5, True)]
