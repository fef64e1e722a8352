"""New cities bring back what they should, counted against the clean and reject jobs under both rules."""

from __future__ import annotations

from staylake import jobs
from staylake.config import DEFAULT_RULES
from staylake.plans.expansion import replay_quarantine, with_cities
from staylake.plans.entities import BUILD_ORDER, ENTITIES
from staylake.plans.silver import SilverFrames
from staylake.sources.tables import RawTables
from staylake.sources.warehouse import Warehouse


def test_names_are_compared_as_in_the_tables():
    assert with_cities(DEFAULT_RULES, [" goa ", "GOA", "delhi", "", "new town"]).cities == (*DEFAULT_RULES.cities, "Goa", "New Town")


def test_counts_equal_the_jobs_under_both_rules(spark, sf0001, tmp_path):
    raw, rules = RawTables(spark, sf0001), with_cities(DEFAULT_RULES, ["Goa", "Kochi", "Pune"])
    frames = [SilverFrames(raw, r, ("hotels", "bookings")) for r in (DEFAULT_RULES, rules)]
    want = {
        ENTITIES[t].raw: (*(getattr(f, t).count() for f in frames), *(f.rejects(t, "r").count() for f in frames)) for t in BUILD_ORDER
    }
    assert {r[0]: tuple(r)[1:] for r in jobs.replay_quarantine(spark, sf0001).collect()} == want
    assert want["bookings_raw"][1] > want["bookings_raw"][0] and want["bookings_raw"][3] < want["bookings_raw"][2]
    same = replay_quarantine(Warehouse(spark, str(tmp_path)), {t: raw.table(t) for t in want}, [], ("a", "b"))
    assert all(r.silver_before == r.silver_after and r.rejected_before == r.rejected_after for r in same.collect())
