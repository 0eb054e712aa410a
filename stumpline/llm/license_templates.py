"""Default license templates for `stumpline.llm.licenses`."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names used in one-line notices, keyed by SPDX identifier, and the opening phrases of those notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    **{
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
        for code, full_name in _CREATIVE_COMMONS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
NOTICE_OPENINGS = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

# The grant paragraph of each license or its standard header.
GRANTS = {
    "AGPL-3.0": _GNU_HEADER.format("GNU Affero General Public License", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
    "GPL-2.0": _GNU_HEADER.format("GNU General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("GNU General Public License", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_HEADER.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("GNU Lesser General Public License", "3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "all-rights-reserved": "All rights reserved.",
}

# The conditions and disclaimers that follow the grant in the short permissive licenses.
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. The software is provided "as is", without warranty of any kind, express or implied, including
but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software."""
_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the author be liable for any
special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with
the use or performance of this software."""
_BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

FULL_TEXTS = {
    "BSD-2-Clause": "\n\n".join([GRANTS["BSD"], _BSD_CONDITIONS, _BSD_DISCLAIMER]),
    "BSD-3-Clause": "\n\n".join(
        [GRANTS["BSD"], _BSD_CONDITIONS, _BSD_THIRD_CONDITION, _BSD_DISCLAIMER]
    ),
    "ISC": "\n\n".join([GRANTS["ISC"], _ISC_DISCLAIMER]),
    "MIT": "\n\n".join([GRANTS["MIT"], _MIT_TERMS]),
}

TEMPLATES = (
    *FULL_TEXTS.items(),
    *GRANTS.items(),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ),
    *(
        (license_id, f"{opening} {name}")
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for opening in NOTICE_OPENINGS
    ),
)
