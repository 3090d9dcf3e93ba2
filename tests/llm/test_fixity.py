import gzip
import io
import shutil

import pytest

from logvigil.llm import fixity
from logvigil.llm.fixity import (
    RECORD,
    ROOT,
    audit_replicas,
    build_merkle_tree,
    locate_corruption,
)
from logvigil.llm.warc import scan_warc, write_warc
from tests.llm.corpora import random_text, sorted_tuples, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including one with an embedded WARC record and one attempting header injection.
PAGES = [(n, f"https://example.org/{n}", random_text(n, 300)) for n in range(400)]
PAGES += [
    PAGES[0],
    (None, None, None),
    (500, "https://example.org/é \r\nContent-Length: 1", ""),
]
PAGES += [
    (501, "", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
    (502, "u", random_text(1, 400_000)),
]
FIRST_WARC_FILE = "part-000000.warc.gz"


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "primary copy"
    write_warc(
        with_conflicting_columns(spark.createDataFrame(PAGES, PAGE_SCHEMA)).coalesce(2),
        str(folder),
    )
    return folder


@pytest.fixture(scope="module")
def trusted(spark, primary):
    return build_merkle_tree(spark, str(primary))


@pytest.fixture
def replica(primary, tmp_path):
    return shutil.copytree(primary, tmp_path / "replica")


def stretches(content):
    return list(scan_warc(io.BytesIO(content)))


def scan_warc_splits(content, split_size):
    stream = io.BytesIO(content)
    starts = range(0, len(content), split_size)
    return [
        segment
        for start in starts
        for segment in scan_warc(stream, start, start + split_size)
    ]


def collect_findings(spark, trusted, replica):
    findings = locate_corruption(
        trusted, build_merkle_tree(spark, str(replica))
    ).collect()
    return sorted((row.file, row.offset, row.problem) for row in findings)


def test_pages_round_trip_compressed_and_uncompressed(primary):
    compressed = b"".join(file.read_bytes() for file in sorted(primary.iterdir()))
    for content in (compressed, gzip.decompress(compressed)):
        records = stretches(content)
        assert [record.block.decode() for record in records] == [
            html or "" for *_, html in PAGES
        ]
        assert records[7].headers["warc-target-uri"] == "https://example.org/7"


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress])
def test_scan_covers_every_byte_of_corrupted_file(primary, unpack):
    compressed = (primary / FIRST_WARC_FILE).read_bytes()
    intact = unpack(compressed[: stretches(compressed)[3].offset])
    for offset in range(0, len(intact), 7):
        # Deliberately corrupt one byte.
        segments = stretches(
            intact[:offset] + bytes([intact[offset] ^ 0x55]) + intact[offset + 1 :]
        )
        ends = [segment.offset + segment.length for segment in segments]
        assert [0, *ends] == [*(segment.offset for segment in segments), len(intact)]
        assert sum(segment.block is not None for segment in segments) >= 2


@pytest.mark.parametrize("unpack", [bytes, gzip.decompress])
@pytest.mark.parametrize("step", [1, 700, 5_000])
def test_split_scans_match_full_scan(primary, unpack, step):
    compressed = (primary / FIRST_WARC_FILE).read_bytes()
    intact = unpack(compressed[: stretches(compressed)[4].offset])
    # Deliberately corrupted at both ends and in the middle.
    for content in (
        intact,
        b"junk" + intact[:-900] + bytes(9_000) + intact + b"junk",
        bytes(900),
    ):
        assert scan_warc_splits(content, step) == stretches(content)


def test_split_starting_at_embedded_record_loses_no_data():
    def make_record(block):
        return b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)

    content = make_record(
        b"before " + make_record(b"quoted") + b" after"
    ) + make_record(b"next")
    outer, following = stretches(content)
    for split_size in range(1, len(content)):
        first, *overlapping, last = scan_warc_splits(content, split_size)
        assert (first, last) == (outer, following)
        assert all(
            segment.offset + segment.length <= outer.length for segment in overlapping
        )


def test_merkle_tree_is_independent_of_split_and_batch_size(
    spark, primary, trusted, monkeypatch
):
    monkeypatch.setattr(fixity, "_SPLIT_BYTES", 150_000)
    monkeypatch.setattr(fixity, "_LEAVES_PER_BATCH", 7)
    assert sorted_tuples(
        build_merkle_tree(spark, str(primary)).collect()
    ) == sorted_tuples(trusted.collect())


def test_identical_replica_has_same_root_hash(spark, trusted, replica):
    replica_tree = build_merkle_tree(spark, str(replica))
    assert (
        replica_tree.filter(f"level = {ROOT}").collect()
        == trusted.filter(f"level = {ROOT}").collect()
    )
    assert replica_tree.filter(f"level = {RECORD}").count() == len(PAGES)
    assert locate_corruption(trusted, replica_tree).count() == 0


def test_traverses_only_branch_with_flipped_bit(spark, trusted, replica, monkeypatch):
    content = bytearray((replica / FIRST_WARC_FILE).read_bytes())
    target_record = stretches(content)[100]
    content[target_record.offset + 40] ^= 1
    (replica / FIRST_WARC_FILE).write_bytes(content)
    node_counts = []
    original_differing = fixity._differing

    def differing_spy(nodes):
        node_counts.append(nodes.count())
        return original_differing(nodes)

    monkeypatch.setattr(fixity, "_differing", differing_spy)
    assert collect_findings(spark, trusted, replica) == [
        (FIRST_WARC_FILE, target_record.offset, "altered")
    ]
    assert sum(node_counts) < 2 * trusted.count() / 5


def test_reports_missing_moved_and_unexpected_data(spark, trusted, replica):
    content = (replica / FIRST_WARC_FILE).read_bytes()
    second_file = "part-000001.warc.gz"
    *_, deleted_record, moved_record = stretches(content)
    second_file_records = stretches((replica / second_file).read_bytes())
    (replica / FIRST_WARC_FILE).write_bytes(
        content[: deleted_record.offset] + content[moved_record.offset :]
    )
    (replica / second_file).write_bytes(b"")
    (replica / "stray.warc").write_bytes(b"not a record")
    assert collect_findings(spark, trusted, replica) == [
        (FIRST_WARC_FILE, deleted_record.offset, "missing"),
        (FIRST_WARC_FILE, moved_record.offset, "moved"),
        *((second_file, record.offset, "missing") for record in second_file_records),
        ("stray.warc", 0, "unexpected"),
    ]


def test_empty_archive_passes_audit_and_cannot_be_overwritten(spark, output):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), output)
    assert audit_replicas(spark, output, {"same": output}).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGE_SCHEMA), output)
