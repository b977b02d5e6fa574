from conftest import assert_matches_sql

from ctrlane.jobs import encoding_jobs, evaluation_jobs
from ctrlane.jobs.sql import reference_sql


def test_oof_target_encoding_matches_sql(spark, sf01):
    df = encoding_jobs.oof_target_encoding(spark, sf01)
    assert_matches_sql(df, reference_sql("oof_target_encoding"), sf01, ["ID"])
