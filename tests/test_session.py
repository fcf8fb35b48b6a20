from touchline.session import materialize, path_exists, scratch_scope


def test_scopes_delete_their_tables_but_for_kept_ones(spark):
    rows = spark.range(3)
    with scratch_scope(spark):
        with scratch_scope(spark):
            inner, kept = materialize(rows), materialize(rows, keep=True)
            files = {name: df.inputFiles()[0] for name, df in (("inner", inner), ("kept", kept))}
        assert not path_exists(spark, files["inner"]) and kept.count() == 3
    assert not path_exists(spark, files["kept"])
