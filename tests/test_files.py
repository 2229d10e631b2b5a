"""Reading trees of whole files, in tasks and through Hadoop."""

import os

import pytest

from casario.plans import extraction
from casario.sources import listing
from casario.sources.files import read_empty_files, read_saved_pages, read_text_files
from tests.support import values


@pytest.fixture(autouse=True, params=["in tasks", "through Hadoop"])
def reader(request, monkeypatch):
    if request.param == "through Hadoop":
        monkeypatch.setattr("casario.sources.files.open_store", lambda *_: None)


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def test_saved_pages_are_read_from_a_folder(spark, tmp_path):
    run_dir, other_run_dir = (
        tmp_path / f"pages/run_{run}/sale/homes/são 5%+b/listings" for run in (1, 2)
    )
    for listings_dir in (run_dir, other_run_dir):
        write_files(
            listings_dir,
            {
                "1.html": "<title>É\r\n</title><h1> a </h1>",
                "2.html": "",
                "3.html.tmp": "x",
            },
        )
    index_df = extraction.index_saved_pages(
        spark, "unused", str(tmp_path), files_dir=f"{tmp_path}/pages", runs=["1"]
    )
    assert values(index_df, "file_path", "title_tag", "h1_text") == [
        (f"{run_dir}/1.html", "É\n", " a "),
        (f"{run_dir}/2.html", "", ""),
    ]
    assert (
        spark.read.csv(
            f"{tmp_path}/index/run_id=1", header=True, multiLine=True
        ).count()
        == 2
    )


def test_folders_of_other_runs_are_never_listed(spark, tmp_path):
    selected_paths = [
        "north [1]/run_1/sale/1.html",
        "north [1]/run_1/run_down_flats/2.html",
        "south/run_1/3.html",
    ]
    excluded_paths = [
        "north [1]/run_10/sale/4.html",
        "south/run_2/5.html",
        "south/6.html",
        "_drafts/run_1/7.html",
    ]
    write_files(tmp_path, dict.fromkeys(selected_paths + excluded_paths, "page"))
    folders = [path for path in tmp_path.rglob("*") if path.is_dir()]
    for folder in folders:
        os.utime(folder, (0, folder.stat().st_mtime))

    pages_df = read_saved_pages(spark, str(tmp_path), ["1"])
    assert values(pages_df, "file_path") == sorted(
        f"{tmp_path}/{name}" for name in selected_paths
    )
    listed_folders = {folder.name for folder in folders if folder.stat().st_atime}
    if not listed_folders:
        pytest.skip("This file system does not record when a folder is listed")
    assert listed_folders == {"north [1]", "south", "run_1", "sale", "run_down_flats"}


@pytest.mark.parametrize(
    ("below", "runs", "count"),
    [("", [], 0), ("", ["3"], 0), ("/run_1/a", ["1"], 1), ("", None, 2)],
)
def test_run_filter_applies_from_any_base_path(spark, tmp_path, below, runs, count):
    write_files(tmp_path, {"run_1/a/1.html": "page", "run_2/a/1.html": "page"})
    assert read_saved_pages(spark, f"{tmp_path}{below}", runs).count() == count


def test_each_file_is_read_in_full_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_BATCH_BYTES", 100)
    files = {f"{i % 3}/{i}.gz": "é" * i for i in range(200)}
    # The invalid UTF-8 byte is synthetic test data.
    write_files(tmp_path, files | {"bad.gz": b"a\xffb", ".hidden.gz": "x"})
    expected = sorted(
        (f"{tmp_path}/{name}", text)
        for name, text in (files | {"bad.gz": "a�b"}).items()
    )
    assert (
        values(read_text_files(spark, str(tmp_path), "*.gz"), "file_path", "content")
        == expected
    )
    assert values(read_empty_files(spark, str(tmp_path), "*.gz"), "file_path") == [
        f"{tmp_path}/0/0.gz"
    ]
