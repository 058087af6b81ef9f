"""Templates for detecting common licences: short phrases and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A ``text`` identifying licence ``label``, detected when ``min_coverage`` of its words match.

    If a phrase starts with another licence's phrase, ``instead_of`` is the label it overrides.
    """

    label: str
    text: str
    min_coverage: float = 1.0
    instead_of: str | None = None


# Licence names and tags, which must match word for word.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("mit", "spdx license identifier mit"),
    Template("mit-0", "spdx license identifier mit 0", instead_of="mit"),
    Template("mit-0", "mit no attribution"),
    Template("apache-2", "apache license version 2"),
    Template("apache-2", "spdx license identifier apache 2"),
    Template("bsd-2-clause", "bsd 2 clause"),
    Template("bsd-3-clause", "bsd 3 clause"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-2", "spdx license identifier gpl 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-3", "spdx license identifier gpl 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("lgpl", "gnu library general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("cc-by", "cc by 4 0"),
    Template("cc-by", "creative commons attribution 4 0"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("cc0", "cc0 1 0 universal"),
    Template("all-rights-reserved", "all rights reserved"),
)

# The published texts and standard headers of the licences, without their copyright lines.
MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
MIT = f"""{MIT_GRANT}, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
MIT_0 = f"""{MIT_GRANT}. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
APACHE_2 = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
BSD_2_CLAUSE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_3_CLAUSE = f"""{BSD_2_CLAUSE}
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
MPL_2 = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

_MIN_NOTICE_COVERAGE = 0.7

NOTICES = (
    Template("mit", MIT, _MIN_NOTICE_COVERAGE),
    # Needs higher coverage: only the text after the grant distinguishes MIT-0 from an MIT excerpt.
    Template("mit-0", MIT_0, 0.92),
    Template("isc", ISC, _MIN_NOTICE_COVERAGE),
    Template("apache-2", APACHE_2, _MIN_NOTICE_COVERAGE),
    Template("bsd-2-clause", BSD_2_CLAUSE, _MIN_NOTICE_COVERAGE),
    Template("bsd-3-clause", BSD_3_CLAUSE, _MIN_NOTICE_COVERAGE),
    Template(
        "gpl-2", GNU_HEADER.format(kind="General", version=2), _MIN_NOTICE_COVERAGE
    ),
    Template(
        "gpl-3", GNU_HEADER.format(kind="General", version=3), _MIN_NOTICE_COVERAGE
    ),
    Template(
        "lgpl",
        GNU_HEADER.format(kind="Library General", version=2),
        _MIN_NOTICE_COVERAGE,
    ),
    Template(
        "lgpl",
        GNU_HEADER.format(kind="Lesser General", version=2.1),
        _MIN_NOTICE_COVERAGE,
    ),
    Template(
        "lgpl",
        GNU_HEADER.format(kind="Lesser General", version=3),
        _MIN_NOTICE_COVERAGE,
    ),
    Template(
        "agpl",
        GNU_HEADER.format(kind="Affero General", version=3),
        _MIN_NOTICE_COVERAGE,
    ),
    Template("mpl-2", MPL_2, _MIN_NOTICE_COVERAGE),
    Template("unlicense", UNLICENSE, _MIN_NOTICE_COVERAGE),
)

STANDARD_TEMPLATES = PHRASES + NOTICES
