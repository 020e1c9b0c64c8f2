import pytest

from scorebook import fs, settings


def test_output_root_comes_from_the_session(spark):
    assert settings.output_root(spark) == spark.conf.get(settings.OUTPUT_DIR_KEY).rstrip("/")
    assert settings.has_checkpoint_dir(spark)


def test_only_own_folders_are_removed(spark, scratch_dir):
    a, b = fs.new_run_dir(scratch_dir, "x"), fs.new_run_dir(scratch_dir, "x")
    assert a != b
    with pytest.raises(ValueError):
        fs.remove_own_dir(spark, scratch_dir, made_by_this_run=False)
    assert fs.exists(spark, scratch_dir)
