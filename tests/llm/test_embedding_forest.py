"""Links between made-up vectors that fill many leaves, against all cosines."""

import numpy as np
import pytest

from pitwall.llm.embeddings import link_embeddings


@pytest.fixture(scope="module")
def vectors():
    """Scattered vectors, pairs of near copies, and one dense crowd that no split can divide."""
    r = np.random.default_rng(4)
    base = r.standard_normal((3000, 24))
    near = base[:600] + 0.12 * r.standard_normal((600, 24))
    crowd = r.standard_normal(24) + 0.02 * r.standard_normal((300, 24))
    return np.vstack([base, near, crowd])


@pytest.mark.parametrize(("leaf", "block", "sample"), [(64, 256, 1 << 15), (64, 128, 64)])
def test_links_across_many_leaves(spark, vectors, leaf, block, sample):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = close.sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in link_embeddings(table, leaf=leaf, block=block, sample=sample).collect()}
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum() and found[:3600].sum() >= 0.9 * links[:3600].sum() > 900
    assert {got[i].component_id for i in range(3600, 3900)} == {3600}
