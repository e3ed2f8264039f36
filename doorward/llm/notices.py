"""Templates for common license notices, by SPDX identifier. A license may have several templates."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Identifier, name and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons license names, keyed by code.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _one_line_templates(identifier: str, name: str) -> Iterator[Template]:
    return (
        Template(identifier, f"{verb} under {name}")
        for verb in ("Licensed", "Released")
    )


def _standard_templates() -> Iterator[Template]:
    yield Template("MIT", _MIT)
    yield Template("ISC", _ISC)
    yield Template("BSD-2-Clause", _BSD_2_CLAUSE)
    yield Template("BSD-3-Clause", f"{_BSD_2_CLAUSE} {_BSD_THIRD_CLAUSE}")
    yield Template("Apache-2.0", _APACHE)
    yield Template("MPL-2.0", _MOZILLA)
    yield Template("Unlicense", _UNLICENSE)
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved.")
    yield from _one_line_templates("MIT", "the MIT License")
    yield from _one_line_templates("Apache-2.0", "the Apache License, Version 2.0")
    yield from _one_line_templates("CC0-1.0", "CC0 1.0")
    for identifier, name, version in _GNU_LICENSES:
        yield Template(
            f"{identifier}-or-later", _GNU_HEADER.format(name=name, version=version)
        )
        yield from _one_line_templates(
            f"{identifier}-only", f"the {name}, version {version}"
        )
        yield from _one_line_templates(
            f"{identifier}-or-later", f"the {name}, version {version} or later"
        )
    for code, name in _CREATIVE_COMMONS.items():
        yield from _one_line_templates(f"CC-{code}-3.0", f"CC {code} 3.0")
        yield from _one_line_templates(f"CC-{code}-4.0", f"CC {code} 4.0")
        yield Template(
            f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International License"
        )


TEMPLATES = tuple(_standard_templates())
