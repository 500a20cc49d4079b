"""Test access policies on the tables and views published for a login."""

import pytest

from spokehouse.layers import governance
from spokehouse.layers.star import StarSchema, publish
from spokehouse.plans.context import load_snapshot
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.scratch import materialize
from tests.support import NOW, assert_same_rows, run_sql_definition


@pytest.fixture(scope="module")
def star(spark, awkward_inputs):
    return StarSchema(
        *map(materialize, load_snapshot(spark, awkward_inputs).star.tables().values())
    )


@pytest.fixture
def views_of(spark, awkward_inputs, star):
    def publish_for_login(login):
        grant = governance.get_grant(
            Inputs(spark, awkward_inputs).role_mapping(), login
        )
        return publish(
            governance.apply_access_policies(star, grant), NOW, prefix="governed_"
        )

    return publish_for_login


@pytest.mark.parametrize(
    "login",
    ["lead_velmira", "insight_korvo", "field_relief", "field_trainee", "field_legacy"],
)
def test_table_policies_propagate_to_views(spark, awkward_inputs, views_of, login):
    def get_expected_rows(definition, columns):
        return (
            run_sql_definition(awkward_inputs, definition)
            .filter(f"login = '{login}'")
            .select(columns)
            .fetchall()
        )

    views_of(login)
    assert_same_rows(
        spark.table("governed_rentals_full"),
        get_expected_rows("governed_rentals_full", "* EXCLUDE (login)"),
    )
    counts_df = spark.sql(
        """SELECT (SELECT count(*) FROM governed_dim_stations), (SELECT count(*) FROM governed_dim_users),
            (SELECT coalesce(sum(zone_rentals), 0) FROM governed_kpi1_anomaly_score)"""
    )
    assert_same_rows(
        counts_df,
        get_expected_rows(
            "governed_kpis", "total_stations, total_registered_riders, total_rentals"
        ),
    )


def test_unmapped_login_sees_only_dim_bikes(views_of, star):
    views = views_of("nobody")
    assert [name for name in star.tables() if not views[name].isEmpty()] == [
        "dim_bikes"
    ]
