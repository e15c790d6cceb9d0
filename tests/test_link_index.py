"""The link index parses only page files that are new or changed."""

from __future__ import annotations

import os
import time

from shelfwise.operators import dom_pass as passes
from shelfwise.plans import pages


def test_only_new_and_changed_files_are_parsed(spark, table_dir, monkeypatch):
    folder, parsed = f"{table_dir}/web_pages.parquet", []
    os.makedirs(folder)

    def store(name, *ids):
        rows = [(i, f"https://s.example.com/{i}", f'<a href="/product/{i}/">x</a>', 200) for i in ids]
        path = f"{table_dir}/{name}-{time.monotonic_ns()}"
        spark.createDataFrame(rows, "page_id long, url string, html string, status int").coalesce(1).write.parquet(path)
        (part,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        os.replace(f"{path}/{part}", f"{folder}/{name}.parquet")

    def counted(src, *args, **kwargs):
        parsed.append(sorted(r.page_id for r in src.select("page_id").collect()))
        return passes.dom_pass(src, *args, **kwargs)

    monkeypatch.setattr(pages, "dom_pass", counted)
    found = lambda: sorted(r.href for r in pages.page_links_table(spark, table_dir).collect())
    store("a", 1, 2)
    assert found() == found() == ["/product/1/", "/product/2/"]
    store("b", 3)
    assert found() == ["/product/1/", "/product/2/", "/product/3/"]
    time.sleep(1.1)
    store("a", 4)
    assert found() == ["/product/3/", "/product/4/"]
    assert parsed == [[1, 2], [3], [4]]
