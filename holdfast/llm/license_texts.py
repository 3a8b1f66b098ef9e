"""Built-in catalogue of names and standard notices for widely used public licences."""

# Maps each phrase that identifies a licence to its label.
NAMES = {
    "mit license": "mit",
    "mit licence": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache": "apache",
    "spdx license identifier gpl": "gpl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}

_GNU_NOTICE = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version. This {work} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the GNU {name} for more details.
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

# The standard notice that each licence specifies for the files it covers, keyed by label.
TEMPLATES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
    """,
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.
    """,
    "gpl": _GNU_NOTICE.format(work="program", name="General Public License"),
    "lgpl": _GNU_NOTICE.format(work="library", name="Lesser General Public License"),
    "agpl": _GNU_NOTICE.format(work="program", name="Affero General Public License"),
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.
    """,
}
