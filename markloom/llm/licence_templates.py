"""Text templates for detecting common public licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence label, its reference text, and the minimum fraction of its words that must match."""

    label: str
    text: str
    min_coverage: float = 1.0


# The three phrases that the licence report counts separately.
BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Additional short phrases that require an exact match.
PHRASES = (
    Template("agpl-3", "gnu affero general public license version 3"),
    Template("all-rights-reserved", "all rights reserved"),
    Template("apache-2", "spdx license identifier apache 2"),
    Template("bsd-2-clause", "spdx license identifier bsd 2 clause"),
    Template("bsd-3-clause", "spdx license identifier bsd 3 clause"),
    Template("cc-by", "cc by 4 0"),
    Template("cc-by", "creative commons attribution 4 0"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("cc0", "cc0 1 0"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "spdx license identifier mit"),
    Template("mpl-2", "mozilla public license version 2"),
)

# Grant paragraphs of the standard notices. Copies are often reflowed, commented out or edited to include names.
NOTICE_COVERAGE = 0.8
NOTICE_TEXTS = {
    "apache-2": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    """,
    "bsd-2-clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.
    """,
    "bsd-3-clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior
        written permission.
    """,
    "gpl-2": """
        This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.
    """,
    "gpl-3": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
    """,
    "mpl-2": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.
    """,
}

LICENCE_TEMPLATES = (
    *BASE_PHRASES,
    *PHRASES,
    *(Template(label, text, NOTICE_COVERAGE) for label, text in NOTICE_TEXTS.items()),
)
