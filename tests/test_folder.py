"""Files read from a folder tree against the whole-file decoder, on files made up for the test."""

import pytest

from factloom.sources.decoders import FileDecodeError, decode_file
from factloom.sources.folder import decode_folder

FILES = {
    "a/plain.csv": (b"nama,tahun\r\nA,2020\r\n\r\n B ,2021\n", ",", True, "utf8"),
    "b/plain.csv": (b"other,one\nZ,1\n", ",", None, None),
    "bom.csv": b"\xef\xbb\xbf\"nama\";\"x \"\"y\"\"\"\n1;2\n",
    "latin.CSV": (b"nama,nilai\ncaf\xe9,5\n", ",", True, "latin1"),
    "headless.csv": (b"1,2,3\n4,5,6", ",", False, "utf8"),
    "twice.csv": (b"a,b,a\n1,2,3\n", ",", True, "utf8"),
    "broken line.csv": (b'a,b\n"one\ntwo",2\n3,4\n', ",", True, "utf8"),
    "uneven+1.csv": (b"a,b\n1,2\n3\n", ",", True, "utf8"),
    "only-header.csv": (b"a,b\n", ",", True, "utf8"),
    "empty.csv": (b"", ",", True, "utf8"),
    "odd.csv": (b"a,b\n1,2\n", "||", True, "utf8"),
    "notes.txt": (b"a,b\n1,2\n", ",", True, "utf8"),
    "large.csv": (b"i,text\n" + b"".join(b"%d,row %d\n" % (i, i) for i in range(40_000)), ",", True, "utf8"),
}
FILES["bom.csv"] = (FILES["bom.csv"], ";", True, "utf8")


@pytest.fixture(scope="module")
def decoded(spark, tmp_path_factory):
    root, work = tmp_path_factory.mktemp("landing"), tmp_path_factory.mktemp("work")
    specs = []
    for i, (path, (content, delimiter, has_header, encoding)) in enumerate(FILES.items(), 1):
        (root / path).parent.mkdir(exist_ok=True)
        (root / path).write_bytes(content)
        specs.append((i, "csv", f"./data/{path}", delimiter, has_header, encoding))
    specs += [(99, "csv", "./data/missing.csv", ",", True, "utf8"), (98, "csv", "./data/plain.csv", ",", True, "utf8")]
    (root / "nobodys.csv").write_text("x,y")

    def keep(df, name):
        df.write.parquet(str(work / name))
        return spark.read.parquet(str(work / name))

    table = spark.createDataFrame(specs, "source_id bigint, source_type string, file_path string, delimiter string, "
                                         "has_header boolean, encoding string")
    small_blocks = {"spark.sql.files.maxPartitionBytes": "100000", "spark.sql.files.openCostInBytes": "0"}
    for name, value in small_blocks.items():
        spark.conf.set(name, value)
    try:
        rows = keep(decode_folder(spark, str(root), table, keep), "decoded")
        lines = spark.read.parquet(str(work / "lines"))
        assert lines.where("source_id = 13").select("block").distinct().count() > 3
        return rows.collect()
    finally:
        for name in small_blocks:
            spark.conf.unset(name)


def test_every_file_gives_what_the_whole_file_decoder_gives(decoded):
    for i, (path, (content, *options)) in enumerate(FILES.items(), 1):
        if not content:
            assert not any(r.source_id == i for r in decoded)
            continue
        status, = [r for r in decoded if r.source_id == i and r.kind == "file"]
        rows = {r.src_row: r.cells for r in decoded if r.source_id == i and r.kind == "row"}
        try:
            header, body = decode_file(content, "." + path.rsplit(".")[-1].lower(), *options)
        except FileDecodeError:
            assert status.error and not rows, path
            continue
        assert (status.error, status.columns, status.n_rows) == (None, header, len(body)), path
        assert rows == {n: dict(zip(header, record)) for n, record in enumerate(body, 1)}, path


def test_files_are_named_by_their_whole_path(decoded):
    assert not {r.source_id for r in decoded} & {98, 99}
    assert [r.cells for r in decoded if r.source_id == 2 and r.kind == "row"] == [{"other": "Z", "one": "1"}]
