"""Licence scan of a small made-up file tree."""
from backcast.llm import licences


def test_files_declare_or_inherit_licences(spark):
    apache, gpl = "Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3."
    files = [("a/LICENSE", f"Some words.\n{apache}\nMore words."), ("a/x.py", "print()"), ("a/b/c/y.py", None), ("a/b/own.py", f"# {gpl}\ncode"),
             ("a/b/z.py", "My driving license was lost in the rain near the old harbour"), ("LICENSE.txt", gpl), ("top.py", ""), ("ab/w.py", "x"),
             (None, apache), (None, "x"), ("a/x.py", "print()"), ("n/LICENSE", "Licensed under CC BY-NC 4.0."), ("n/x", "")]
    rows = licences.scan(spark.createDataFrame([(*f, "extra") for f in files], "path string, text string, score string")).collect()
    found = sorted((r.path or "", r.licence or "", r.declared_in or "") for r in rows)
    assert found == sorted([
        ("a/LICENSE", "Apache-2.0", "a/LICENSE"), ("a/x.py", "Apache-2.0", "a/LICENSE"), ("a/x.py", "Apache-2.0", "a/LICENSE"),
        ("a/b/c/y.py", "Apache-2.0", "a/LICENSE"), ("a/b/own.py", "GPL-3.0", "a/b/own.py"), ("a/b/z.py", "Apache-2.0", "a/LICENSE"),
        ("LICENSE.txt", "GPL-3.0", "LICENSE.txt"), ("top.py", "GPL-3.0", "LICENSE.txt"), ("ab/w.py", "GPL-3.0", "LICENSE.txt"),
        ("", "Apache-2.0", ""), ("", "", ""), ("n/LICENSE", "CC-BY-NC-4.0", "n/LICENSE"), ("n/x", "CC-BY-NC-4.0", "n/LICENSE")])


def test_an_empty_tree_gives_no_rows(spark):
    assert licences.scan(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licence_files_and_wrapped_headers_are_compared_whole(spark):
    holder = "Copyright (c) 2021 Made-up Harbour Works and contributors\n\n"
    mit = licences.TEXTS["MIT"].split("\n", 2)[2]  # without its title
    gpl = ["This program is free software: you can redistribute it and/or", "modify it under the terms of the GNU General Public License as",
           "published by the Free Software Foundation, either version 3 of the", "License, or (at your option) any later version."]
    bsd = licences.TEXTS["BSD-2-Clause"]
    files = {f"{name}/LICENSE": (name, holder + text) for name, text in licences.TEXTS.items()} | {
        "untitled/COPYING": ("MIT", holder + mit), "a.py": ("GPL-3.0", "\n".join(["#!/bin/python", "# Harbour tools", "#", *(f"# {g}" for g in gpl), "", "run()"])),
        "b.c": ("BSD-2-Clause", f"/*\n{holder}{bsd}*/\nint main() {{ return 0; }}\n"), "c.js": ("MIT", "// SPDX-License-Identifier: MIT\nrun()"),
        "d.js": (None, "// SPDX-License-Identifier: Harbour-1.0\nrun()"), "e/LICENSE": ("MIT", "MIT License")}
    rows = licences.scan(spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {path: licence for path, (licence, _) in files.items()}
