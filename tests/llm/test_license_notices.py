"""Labels of license notices as projects word them, and of sentences that only sound like one."""

from __future__ import annotations

import pytest

from kinship.llm.licenses import LicenseScanner

NOTICES = {
    "GNU General Public License version 2": "gpl,gpl-2.0",
    "the GNU General Public License v2.0": "gpl,gpl-2.0",
    "Licensed under GPLv2 or later": "gpl-2.0",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "GNU Affero General Public License version 3": "agpl-3.0,gpl",
    "Apache License, Version 2.0": "apache-2.0",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "apache-2.0",
    "Mozilla Public License, v. 2.0": "mpl-2.0",
    "Eclipse Public License - v 2.0": "epl-2.0",
    "Boost Software License - Version 1.0": "bsl-1.0",
    "BSD 3-Clause License": "bsd-3-clause",
    "2-Clause BSD License": "bsd-2-clause",
    "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "available under the Python Software Foundation License": "psf-2.0",
    "released under MIT.": "mit",
    "SPDX-License-Identifier: MIT": "mit",
}
NO_NOTICES = [
    "published under python rule",
    "available under ruby skies",
    "provided under apache helicopters",
    "a license to drive under general public scrutiny",
    "version 2 of the license plate",
]


@pytest.mark.parametrize("text", NOTICES)
def test_notice(text):
    assert LicenseScanner().describe(text.encode())["labels"] == NOTICES[text]


@pytest.mark.parametrize("text", NO_NOTICES)
def test_no_notice(text):
    found = LicenseScanner().describe(text.encode())
    assert (found["labels"], found["score"]) == ("", 0.0)
