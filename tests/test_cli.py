from switchboard.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for name in ("status_board", "status_cards", "call_facts", "validate_sources", "stream_refresh"):
        assert name in names


def test_job_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "cards")
    main(["job", "status_cards", "--extract", f"{data_root}/sf0.001", "--out", out,
          "--as-of", "2024-01-15 18:00:00"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].agentes_conectados >= rows[0].agentes_disponibles


def test_refresh_once_publishes_the_board(spark, data_root, tmp_path):
    from collections import Counter

    from switchboard.plans.live import status_board
    main(["refresh", "--extract", f"{data_root}/sf0.001", "--work", str(tmp_path / "work"), "--once",
          "--as-of", "2024-01-15 18:00:00"])
    published = Counter(tuple(r) for r in spark.table("tb_details").collect())
    assert published == Counter(tuple(r) for r in status_board(spark, f"{data_root}/sf0.001").collect())
