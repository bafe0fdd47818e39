import random
import textwrap

import pytest

from indicatorlake.llm.licenses import TEMPLATES, find_licenses, fit_license_model

from .conftest import prose


def test_damaged_statements_are_found(spark):
    """Held out: statements damaged and placed in ways that training never saw."""
    rng = random.Random(21)
    rows, want = [], {}
    for i in range(240):
        lines = [prose(rng, rng.randrange(3, 60)) for _ in range(rng.randrange(1, 5))]
        if i % 2:
            family = rng.choice(list(TEMPLATES))
            words = rng.choice(TEMPLATES[family]).replace("4.0", "3.0").split()
            if len(words) > 12:
                del words[rng.randrange(len(words))]
            want[i, at := rng.randrange(len(lines) + 1)] = family
            lines.insert(at, " ".join(words))
        rows.append((i, "\n".join(lines), "x"))
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string, family string")).collect()
    made = {(r["doc_id"], r["paragraph"]): r["family"] for r in found}
    assert set(made) == set(want)
    assert sum(made[k] == want[k] for k in want) >= 0.95 * len(want)


def test_odd_rows(docs, no_docs):
    assert find_licenses(docs).count() == 0
    assert find_licenses(no_docs).count() == 0


def test_wrapped_notices_and_short_identifiers_are_found(spark):
    notices = {
        "mit": TEMPLATES["mit"][0],
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    }
    rows, want = [], set()
    for family, notice in notices.items():
        for width in (40, 72, 80):
            for mark in ("", "# "):
                wrapped = textwrap.fill(notice, width, initial_indent=mark, subsequent_indent=mark)
                want.add((len(rows), 2, family))
                rows.append((len(rows), f"{prose(random.Random(width), 9)}\n\n{wrapped}\n{prose(random.Random(1), 30)}"))
    short = {
        "SPDX-License-Identifier: MIT": ["mit"],
        "// SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)": ["bsd", "gpl"],
        '"license": "Apache-2.0", Released under the MIT License.': ["apache", "mit"],
        "SPDX-License-Identifier: Zlib": ["unknown"],
        "Released under MIT license.": ["unknown"],
        "license: see the river": [],
    }
    for line, families in short.items():
        want |= {(len(rows), 0, family) for family in families}
        rows.append((len(rows), line))
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == want
    assert len(found) == len(want)


@pytest.mark.parametrize("family", ["agpl", "lgpl", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd", "cc-by-nc", "cc-by-sa", "isc", "gfdl", "epl", "cc0"])
def test_families_left_out_of_training_never_become_a_neighbour(family):
    ordinary = [prose(random.Random(i), 20) for i in range(300)]
    model = fit_license_model(ordinary, {f: t for f, t in TEMPLATES.items() if f != family})
    for notice in TEMPLATES[family]:
        if family == "lgpl" and "lesser" not in notice.lower():
            continue
        for width in (60, 75, 1_000):
            named = {f for _, f, *_ in model.statements(textwrap.fill(notice, width))}
            # what it shares word for word with another family, such as a warranty, is all that may be found
            assert named <= {"unknown"}, (notice, width, named)


def test_each_family_is_told_from_its_neighbours():
    model = fit_license_model([prose(random.Random(i), 20) for i in range(300)])
    for family, notices in TEMPLATES.items():
        for notice in notices:
            assert [f for _, f, *_ in model.statements(textwrap.fill(notice, 72))] == [family], notice
