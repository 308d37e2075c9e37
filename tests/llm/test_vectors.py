"""Links and components of embeddings against all pairs."""

import numpy as np
import pytest

from conversio.llm import vectors


def plain(near, label):
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    root = np.arange(len(near))
    while True:
        lower = np.where(linked, root, len(near)).min(axis=1)
        if (lower == root).all():
            return linked.sum(axis=1) - 1, root
        root = lower


def compare(spark, near, label):
    rows = [(k, x.tolist(), int(c), "clash") for k, (x, c) in enumerate(zip(near, label))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row string").repartition(4)
    found = sorted(vectors.link_vectors(table).collect())
    links, root = plain(near, label)
    assert [r.n_links for r in found] == links.tolist()
    assert [r.component_id for r in found] == root.tolist()
    assert [r.kept for r in found] == (root == np.arange(len(near))).tolist()


def circle(degrees):
    return np.column_stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))])


def test_a_chain_is_one_component(spark):
    compare(spark, circle([10, -10, 0, 60, 71, 49, 180]), np.zeros(7))


def test_tight_groups_link_with_each_other(spark):
    draw = np.random.default_rng(1)
    a, b = np.eye(32)[:2]
    turned = 0.985 * a + np.sqrt(1 - 0.985**2) * b
    groups = [np.repeat(x[None], 60, axis=0) + 1e-5 * draw.normal(size=(60, 32)) for x in (a, turned)]
    others = draw.normal(size=(300, 32))
    compare(spark, np.concatenate([*groups, others, np.repeat(a[None], 40, axis=0)]), np.zeros(460))


@pytest.mark.parametrize("cell, block", [(60, 12_000), (60, 25), (4000, 90)])
def test_cells_and_blocks_lose_no_links(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL_VECTORS", cell)
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(5)
    near = circle(draw.uniform(0, 360, 260))
    compare(spark, np.concatenate([near, near[:30], near[:1].repeat(20, axis=0)]), draw.integers(0, 2, 310))
