"""Licence notices and short licence texts used as matching templates, labelled by SPDX identifier."""

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_TERMS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    'of the Software. The Software is provided "as is", without warranty of any kind, express or implied, including '
    "but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In "
    "no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in "
    "an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or "
    "other dealings in the Software."
)

# Licence names as they appear in one-line notices.
_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
_NOTICES = (
    "Licensed under {name}.",
    "Released under {name}.",
    "This work is licensed under {name}.",
)

# Standard headers for long licences, and the full text or grant clause for short ones.
_TEXTS = [
    (
        "AGPL-3.0",
        _GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("GPL-2.0", _GNU_HEADER.format(name="GNU General Public License", version=2)),
    ("GPL-3.0", _GNU_HEADER.format(name="GNU General Public License", version=3)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "LGPL-3.0",
        _GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx, notice.format(name=name))
        for spdx, names in _NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *_TEXTS,
)
