from pitchlake import jobs
from pitchlake.plans import marts
from tests.oracle import assert_same_rows


def test_league_table_matches_reference(spark, sf001, duck_sf001):
    assert_same_rows(jobs.league_table(spark, sf001), duck_sf001, marts.LEAGUE_TABLE_SQL, ordered=True)
