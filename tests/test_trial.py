import json

import pytest

from changescope import Settings, Warehouse
from changescope.jobs import trial
from changescope.queries import marts
from tests.builders import at, day, make_observation, sources, values


@pytest.mark.parametrize("location", ["", "/", "/raw", "/../production"])
def test_trial_rejects_path_inside_production_warehouse(spark, tmp_path, location):
    production = Warehouse(spark, str(tmp_path / "production"))
    with pytest.raises(ValueError, match="outside"):
        trial.build_trial(
            sources(spark), production, production.root + location, Settings()
        )


def test_threshold_trial_ranks_match_digest_for_old_and_new_settings(spark, data_dir):
    impact_df = marts.threshold_trial_build(spark, data_dir)
    key_columns = ("detected_week", "github_repo_id", "change_type")
    for variant, settings in (("old", Settings()), ("new", marts.TRIAL_SETTINGS)):
        ranks = values(
            impact_df.dropna(subset=[f"{variant}_digest_rank"]),
            *key_columns,
            f"{variant}_digest_rank",
        )
        assert ranks == values(
            marts.weekly_digest(spark, data_dir, settings), *key_columns, "digest_rank"
        )
