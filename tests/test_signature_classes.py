"""Elements whose bursts all start together: pairs of them, and what they cost."""

from __future__ import annotations

import pytest

from burstmatch.operators import graph, similarity
from burstmatch.operators.signatures import ELEMENT
from burstmatch.plans import correlation
from burstmatch.plans import queries as q
from burstmatch.plans.correlation import element_order
from tests.helpers import multiset

SIGNATURES = "int_id string, object_class string, onsets array<bigint>, touched boolean"


@pytest.mark.parametrize("touching", [None, "touched"])
def test_equal_signatures_are_compared_once(spark, monkeypatch, touching):
    first, second = list(range(0, 60, 3)), [*range(0, 45, 3), 100, 110, 120]
    units = [(str(i), "706", first if i < 30 else second, i % 7 == 0) for i in range(50)]
    compared, meeting = [], similarity._meeting
    monkeypatch.setattr(similarity, "_meeting", lambda s, *a: compared.append(s.count()) or meeting(s, *a))
    got = similarity.prefix_join(spark.createDataFrame(units, SIGNATURES), ELEMENT, element_order(),
                                 carry=[touching] if touching else [], touching=touching).collect()
    assert compared == [2 if touching is None else 4]
    expected = {(str(a), str(b)): 15 if (a < 30) != (b < 30) else 20 if a < 30 else 18
                for a in range(50) for b in range(a) if touching is None or a % 7 == 0 or b % 7 == 0}
    assert len(got) == len(expected)
    assert {(r.int_id_a, r.int_id_b): r.shared for r in got} == expected
    assert all((r.n_a, r.n_b) == tuple(20 if int(i) < 30 else 18 for i in (r.int_id_a, r.int_id_b)) for r in got)


@pytest.fixture(scope="module")
def alike(spark):
    """Signatures of 60 elements, most of them in classes of equal onsets. The keys of
    two elements read the same, with different partners or with each other's."""
    base = [list(range(40 * i, 40 * i + 40, 2)) for i in range(4)]
    kinds = [base[0], base[0][:15] + [900, 902, 904], base[0][5:] + [910, 912], base[1], base[1][:14] + [920, 922], base[2], base[3]]
    units = [(str(i), "706", kinds[i * i % 6]) for i in range(56)]
    units += [("7_1", "2", kinds[0]), ("7", "1_2", kinds[3]), ("8_1", "2", kinds[1]), ("8", "1_2", kinds[1]), ("99", "706", kinds[6])]
    return spark.createDataFrame(units, "int_id string, object_class string, onsets array<bigint>").cache()


@pytest.mark.parametrize("by_pair, by_class", [
    (graph.partner_counts, graph.class_partner_counts),
    (graph.correlation_clusters, lambda classes: graph.correlation_clusters(graph.linking_pairs(classes))),
])
def test_classes_tell_what_their_pairs_tell(alike, by_pair, by_class):
    expected = by_pair(correlation.pairs_of_signatures(alike))
    got = by_class(correlation.correlated_classes(alike))
    assert got.columns == expected.columns
    assert multiset(got.collect()) == multiset(expected.collect()) != []


def test_pairs_are_counted_by_class(alike):
    assert graph.count_pairs(correlation.correlated_classes(alike)) == correlation.pairs_of_signatures(alike).count() > 0


def test_many_equal_elements_make_no_row_for_each_pair(spark):
    units = spark.range(20_000).selectExpr("CAST(id AS string) AS int_id", "'706' AS object_class",
                                           "sequence(0L, 38L, 2L) AS onsets")
    counts = graph.class_partner_counts(correlation.correlated_classes(units))
    assert counts.selectExpr("count(*)", "min(partners)", "max(partners)", "sum(as_first)").first()[:] == \
        (20_000, 19_999, 19_999, 20_000 * 19_999 // 2)


@pytest.mark.parametrize("job", [
    q.partner_counts,
    q.correlation_clusters,
])
def test_jobs_do_without_a_row_for_each_pair(spark, sf_small, monkeypatch, job):
    monkeypatch.delattr(similarity, "_meeting_by_class")
    assert job(spark, sf_small)
