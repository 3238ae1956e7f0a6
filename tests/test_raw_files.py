"""Line numbers of raw log files that many tasks read in blocks."""

from starmart.sources import raw_files


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    # made-up lines of uneven length, some blank, one with a carriage return
    texts = {f"{day}/{name}.json": [f"{day}-{name}-{k}" + "x" * (k * 37 % 400) * (k % 5 > 0) for k in range(n)]
             for day in ("a", "b") for name, n in (("long", 4000), ("short", 3), ("one", 1))}
    texts["b/odd.json"] = ["", "first\r", "", "last"]
    for path, lines in list(texts.items()):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(("\n".join(lines) + "\n" * (len(lines) > 1)).encode())
        texts[path] = lines + [""] * (len(lines) > 1)  # after the closing line feed
    (tmp_path / "b/empty.json").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = raw_files.read_log_files(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 10
        got = {(r.file_path.removeprefix(f"file:{tmp_path}/").removeprefix(f"file://{tmp_path}/"), r.line_no): r.line
               for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(path, k): line.rstrip("\r") for path, lines in texts.items() for k, line in enumerate(lines, 1)}
