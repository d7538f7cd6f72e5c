"""The pipeline's stages on made-up rows with nulls, repeats and clashing column names."""

import corpus_pipeline


def test_stages_keep_columns_and_survive_odd_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(60)
    extra = spark.createDataFrame([(None, None, None, None, None), (5, "", "en", "s", 0), (5, "", "en", "s", 0)], docs.schema)
    odd = docs.union(extra).selectExpr("*", "1 AS p_toxic", "'x' AS row", "2 AS _copies", "3 AS shard")
    for table in (odd, odd.limit(0)):
        size = table.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, f"{data_dir}/sf0.001")
            assert out.columns == odd.columns, name
            assert (out.count() > 0) == (size > 0), name
        placed = corpus_pipeline.STAGES[-1][1](spark, table, f"{data_dir}/sf0.001")
        assert placed.count() == size and {"shard", "slot", "row"} <= set(placed.columns)


def test_one_near_duplicate_stays_however_files_are_split(spark, tmp_path):
    """Made-up texts: 300 different ones, each with three copies, one of them slightly changed."""
    def text(i):
        return " ".join(f"w{i * 131 + j * j % 97}x{j % 7}" for j in range(80))

    rows = [(k * 1000 + i, text(i) + (" changed" if k == 2 else ""), "kept") for i in range(300) for k in range(4)]
    rows += [(None, text(0), "kept"), (5, text(5), "kept"), (9001, None, "kept"), (9002, "", "kept"), (9002, "", "kept")]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(7).write.parquet(path)
    out = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), "")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "2000")
        kept = sorted(r["doc_id"] for r in out.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert kept == [*range(300), 9001, 9002, 9002]
