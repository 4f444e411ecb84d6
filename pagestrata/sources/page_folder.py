"""Read and write pages as a folder of ``<slug>.html`` files, the layout of a crawler's cache.

A single index page is named ``countries.html``; multiple index pages are ``countries.<number>.html``. A slug
too long for a file name is replaced by its hash. Sidecar files in ``_slugs`` record the original slug of each
hashed file, and of any country page whose name collides with the index. A large cache can be *nested*, that
is, sharded across subfolders.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagestrata.functions.urls import INDEX_PATH, SITE_ROOT, link_slug
from pagestrata.operators.ordering import last_per_key, with_row_number
from pagestrata.scratch import materialize
from pagestrata.sources.files import FileSystem
from pagestrata.sources.folders import read_file_text, list_files, locate
from pagestrata.sqltext import quote

INDEX_NAME = "countries"

_SLUGS = "_slugs"
# File systems limit names to 255 bytes.
_FILE_NAME_EXPR = (
    "concat(IF(octet_length(slug) > 250, concat('~', sha2(slug, 256)), slug), '.html')"
)
_IS_SLUG_RECORDED = f"(startswith(name, '~') OR name = '{INDEX_NAME}.html')"
_INDEX_FILE_PATTERN = quote(rf"^{INDEX_NAME}(?:\.(-?[0-9]+))?\.html\z")


def write_pages(pages: DataFrame, folder: str, *, nested: bool = False) -> None:
    """Write one UTF-8 file per ``slug`` and ``html`` row, overwriting an existing file only if it differs.

    Slugs must be unique. Each file is written atomically, so task retries are safe.
    """
    FileSystem(pages.sparkSession, folder).make_folder(folder)
    fs, root = locate(pages.sparkSession, folder)

    def content_matches(path: str, content: bytes) -> bool:
        if fs.get_file_info(path).size != len(content):
            return False
        with fs.open_input_stream(path, compression=None) as stream:
            return stream.read() == content

    def write_file(text: str, subfolder: str, name: str) -> None:
        if "/" in name:
            raise ValueError(f"{name!r} would be stored outside the folder")
        path, temp_path = (
            posixpath.join(root, subfolder, basename)
            for basename in (name, f".{uuid.uuid4().hex}")
        )
        if not content_matches(path, text.encode()):
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.encode())
            fs.move(temp_path, path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                if page["is_recorded"]:
                    write_file(page["slug"], _SLUGS, page["name"])
                write_file(page["html"] or "", page["subfolder"], page["name"])
            yield batch.select(["name"])

    files_df = pages.selectExpr(
        "slug",
        "html",
        f"{_FILE_NAME_EXPR} AS name",
        f"{_subfolder_expr(nested)} AS subfolder",
    )
    written_df = files_df.selectExpr(
        "*", f"{_IS_SLUG_RECORDED} AS is_recorded"
    ).mapInArrow(write_batches, "name STRING")
    written_df.write.format("noop").mode("append").save()


def write_cache(pages: DataFrame, folder: str, *, nested: bool = False) -> None:
    """Write the latest version of each country page (keyed by slug) and each index page (keyed by URL)."""
    keyed_df = pages.filter("kind IN ('country', 'index')").selectExpr(
        "kind", f"IF(kind = 'index', url, {link_slug('url')}) AS key", "page_id", "html"
    )
    slug_expr = (
        f"IF(kind = 'index', concat({quote(INDEX_NAME)}, '.', page_id), key) AS slug"
    )
    latest_df = last_per_key(keyed_df, ["key", "kind"], "page_id")
    write_pages(latest_df.selectExpr(slug_expr, "html"), folder, nested=nested)


def read_pages(slugs: DataFrame, folder: str, *, nested: bool = False) -> DataFrame:
    """Return each slug with its file's ``html``: ``''`` if the file is empty, null if it is missing.

    Tasks open only the requested files; the folder is never listed.
    """
    path_expr = f"concat({_subfolder_expr(nested)}, {_FILE_NAME_EXPR})"
    return slugs.select(
        "slug", read_file_text(slugs.sparkSession, folder, path_expr).alias("html")
    )


def scan_pages(
    spark: SparkSession, folder: str, site_root: str = SITE_ROOT
) -> DataFrame:
    """Read all pages, including empty ones, in the page store schema. Index pages get ids in page number order.

    The folder and its subfolders are listed once. Page files are opened only by queries that use ``html``.
    """
    files_df = list_files(spark, folder).filter("endswith(name, '.html')")
    recorded_slug = read_file_text(
        spark, folder, f"IF({_IS_SLUG_RECORDED}, concat('{_SLUGS}/', name), NULL)"
    )
    metadata_df = files_df.withColumn("slug", recorded_slug).selectExpr(
        "path",
        "modified AS fetched_at",
        f"IF(slug IS NULL AND name RLIKE {_INDEX_FILE_PATTERN}, 'index', 'country') AS kind",
        f"try_cast(regexp_extract(name, {_INDEX_FILE_PATTERN}) AS BIGINT) AS number",
        f"""concat({quote(site_root + INDEX_PATH)}, '/',
                   IF(kind = 'index', coalesce(concat('?page=', number), ''),
                      coalesce(slug, left(name, length(name) - length('.html'))))) AS url""",
    )
    numbered_df = with_row_number(
        materialize(metadata_df), ["number", "path"], "page_id"
    )
    # Repartition explicitly: Spark would size tasks by the file names, which are tiny compared to the contents.
    pages = numbered_df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return pages.select(
        "page_id",
        "kind",
        "url",
        "fetched_at",
        read_file_text(spark, folder, "path").alias("html"),
    )


def _subfolder_expr(nested: bool) -> str:
    return "concat(left(sha2(slug, 256), 3), '/')" if nested else "''"
