"""Vector and archive operators against brute force, on rows made up for the tests."""

import os

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm import vector_dedup, vector_search, warc
from tagpulse.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string"


def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 16)).astype(np.float32)
    base[250:280] = base[0] + 0.05 * rng.standard_normal((30, 16))
    base[280:] = base[1]
    rows = [(i, v.tolist(), i % 2 if i < 250 else 0, "x") for i, v in enumerate(base)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    return base, spark.createDataFrame(rows + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)], SCHEMA)


def test_search_finds_the_nearest(spark):
    base, df = vectors(spark)
    found = {}
    for r in vector_search.search(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 300, 20))
    hits = 0
    for query, got in found.items():
        distance = np.sqrt(((base.astype(float) - base[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(300), distance))[:10].tolist()) & set(got))
    assert hits >= 0.9 * 10 * len(found)
    assert vector_search.search(df.limit(0), F.lit(True)).count() == 0


def test_search_with_repeated_ids_and_sparse_leaves(spark):
    """Rows that share an id are one query and never its neighbours; far-off vectors still get ``k`` rows."""
    rng = np.random.default_rng(2)
    base = rng.standard_normal((400, 8)).astype(np.float32)
    base[::40] += 50 * rng.standard_normal((10, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(0, base[0].tolist()), (0, base[0].tolist()), (40, base[41].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for block_rows in (8192, 30):
        found = {}
        for r in vector_search.search(df, F.col("vec_id") % 40 == 0, recall=0.01, block_rows=block_rows).collect():
            found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
        assert set(found) == set(range(0, 400, 40))
        assert all(sorted(rank for rank, _ in got) == list(range(1, 11)) for got in found.values())
        assert all(query not in {v for _, v in got} for query, got in found.items())
    few = vector_search.search(df.where("vec_id < 5"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]


def test_links_between_vectors(spark):
    base, df = vectors(spark)
    units = base / np.linalg.norm(base.astype(float), axis=1)[:, None]
    label = np.array([i % 2 if i < 250 else 0 for i in range(300)])
    linked = (units @ units.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    rows = {r.vec_id: r for r in vector_dedup.link_vectors(df).collect()}
    assert len(rows) == 306 and all(rows[i].n_links == linked[i].sum() for i in range(300))
    assert rows[250].component_id == 0 and rows[299].component_id == 280 and rows[1003].component_id == 1003
    crowded = {r.vec_id: r.n_links for r in vector_dedup.link_vectors(df, cell_rows=7).collect()}
    assert crowded == {i: r.n_links for i, r in rows.items()}
    assert vector_dedup.link_vectors(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 70), (5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(1, 61), 1), 70: 70, 100: 70}


def arc(version, url, block):
    """A one-record ARC file."""
    names = {1: "1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n", 2: "2 0 Test\nURL ... Archive-length\n"}[version]
    extra = "200 - - 0 f " if version == 2 else ""
    head = f"filedesc://f 0.0.0.0 20010203040506 text/plain {extra}{len(names)}\n{names}\n"
    return f"{head}{url} 192.0.2.1 20010203040506 text/html {extra}{len(block)}\n".encode() + block + b"\n"


def test_archives_become_warc(spark, scratch):
    page = b"HTTP/1.0 200 OK\r\n\r\n<p>\r\n\r\nWARC/1.1 \xff</p>"
    rows = [(1, arc(1, "http://a.example/x y", page)), (2, arc(2, "http://b.example/", page)), (3, arc(2, "-", b"")), (4, None), (5, b"junk")]
    path = os.path.join(scratch, "warc")
    warc.convert_archives(spark.createDataFrame(rows, "source_id long, arc binary"), path)
    found = {r.source_id: r for r in warc.read_archives(spark, path).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[2].record_type, bytes(found[2].payload)) == ("response", page.partition(b"\r\n\r\n")[2])
    assert (found[1].record_type, found[1].refers_to, found[1].payload_digest) == ("revisit", 2, found[2].payload_digest)
    assert found[1].payload_bytes == found[2].payload_bytes and found[3].payload_bytes == 0
    assert warc.iso_date("20010203040506") == "2001-02-03T04:05:06Z"
