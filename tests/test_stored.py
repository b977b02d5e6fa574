"""Versions, stored stages, hand-kept text files and saved streaming state."""

import tempfile

import pytest

from ctrlane.jobs import  stream_jobs
from ctrlane.sources.tables import load_table, write_table, write_text


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("mark", ["", "﻿"])
@pytest.mark.parametrize("quoted", [False, True])
def test_text_tables_keep_their_values(spark, folder, mark, quoted):
    header = '"column","value, with comma"' if quoted else "column,value"
    write_text(spark, f"{folder}/plan.TXT", f'{mark}{header}\r\na," spaced, ""quoted""\nsecond line "\n b ,\n"",ü\n')
    rows = load_table(spark, f"{folder}/plan.TXT")
    assert rows.columns == (["column", "value, with comma"] if quoted else ["column", "value"])
    assert [tuple(r) for r in rows.collect()] == [("a", ' spaced, "quoted"\nsecond line '), (" b ", None), (None, "ü")]


def test_other_formats_are_refused(spark, folder):
    spark.range(2).write.parquet(f"{folder}/t.pq")
    assert load_table(spark, f"{folder}/t.pq").count() == 2
    with pytest.raises(ValueError):
        load_table(spark, f"{folder}/t.xlsx")


@pytest.mark.parametrize("stop_at", ["levels", "model", "manifest"])
def test_a_stop_while_saving_state_is_survived(spark, folder, stop_at, monkeypatch):
    def fit(path):
        write_table(spark.range(1), f"{path}/levels")
        if stop_at == "levels":
            raise KeyboardInterrupt
        write_table(spark.range(1), f"{path}/model/metadata")
        if stop_at == "model":
            raise KeyboardInterrupt
        write_table(spark.range(7), f"{path}/model/data")

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(stream_jobs, "complete_version", stopped)
        stream_jobs.frozen_state(spark, folder, fit)
    stop_at = None
    state = stream_jobs.frozen_state(spark, folder, fit)
    assert spark.read.parquet(f"{state}/model/data").count() == 7
    assert stream_jobs.frozen_state(spark, folder, stopped) == state
