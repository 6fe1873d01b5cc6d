"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a licence.

    A match must include every word in ``required``. These words distinguish the licence from similar ones.
    """

    license: str
    text: str
    required: str = ""


# SPDX identifier, licence name as used in one-line notices, and the words required for a match.
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    ("CC-BY-4.0", "CC BY 4.0", "CC BY 4"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "CC SA 4"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0", "CC ND 4"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "CC NC 4"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0", "CC NC SA 4"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0", "CC NC ND 4"),
)

# Standard licence texts and file headers, as published by the licence stewards.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""

TEMPLATES = (
    *(
        Template(license_id, f"under {name}", required)
        for license_id, name, required in _LICENSE_NAMES
    ),
    Template("MIT", _MIT, "sublicense"),
    Template("ISC", _ISC, "fee"),
    Template("BSD-2-Clause", _BSD_2),
    Template("BSD-3-Clause", _BSD_2 + _BSD_THIRD_CLAUSE, "endorse"),
    Template("Apache-2.0", _APACHE_HEADER, "Apache"),
    Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    Template(
        "GPL-2.0", _GNU_HEADER.format(name="General Public", version="2"), "GNU 2"
    ),
    Template(
        "GPL-3.0", _GNU_HEADER.format(name="General Public", version="3"), "GNU 3"
    ),
    Template(
        "LGPL-2.1",
        _GNU_HEADER.format(name="Lesser General Public", version="2.1"),
        "Lesser 2",
    ),
    Template(
        "LGPL-3.0",
        _GNU_HEADER.format(name="Lesser General Public", version="3"),
        "Lesser 3",
    ),
    Template(
        "AGPL-3.0",
        _GNU_HEADER.format(name="Affero General Public", version="3"),
        "Affero",
    ),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "all rights reserved"
    ),
)
