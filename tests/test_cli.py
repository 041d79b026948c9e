from paperloom.cli import main


def test_build_corpus_and_search(spark, sample_dir, out, tmp_path):
    main(
        f"""build-corpus --entries {sample_dir}/paper_entries.parquet --responses {sample_dir}/fetch_responses.parquet
        --documents text --category cs.CL --limit 20 --cache-dir {out}/cache --out-dir {out}/corpus""".split()
    )
    longest_chunk = max(
        spark.read.parquet(f"{out}/corpus/chunks").collect(),
        key=lambda row: len(row.text),
    )
    (tmp_path / "questions.txt").write_text(
        " ".join(longest_chunk.text.split()), encoding="utf-8"
    )
    main(
        f"search --chunks {out}/corpus/chunks --questions {tmp_path}/questions.txt --out-dir {out} -k 1".split()
    )
    assert [row.chunk_id for row in spark.read.parquet(f"{out}/result").collect()] == [
        longest_chunk.chunk_id
    ]


def test_list_and_run_query(spark, sample_dir, out, capsys):
    main(["list"])
    assert "evaluate_search: Mean nDCG@10" in capsys.readouterr().out
    main(f"query evaluate_search --data-dir {sample_dir} --out-dir {out}".split())
    assert spark.read.parquet(f"{out}/result").count() == 3
    assert (
        not spark.read.parquet(f"{out}/runs/hybrid").isEmpty()
        and not spark.read.parquet(f"{out}/metrics").isEmpty()
    )
