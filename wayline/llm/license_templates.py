"""Built-in templates for the licence scan. Any DataFrame with `license` and `text` columns can be used instead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPRIETARY = "LicenseRef-Proprietary"

# SPDX identifiers mapped to the licence names used in notices.
_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "BUSL-1.1": ("the Business Source License 1.1",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "SSPL-1.0": ("the Server Side Public License, version 1",),
    "Unlicense": ("the Unlicense",),
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} Public License as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
    WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
    {name} Public License for more details."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# Standard licence headers and grant clauses, as published by the licence stewards.
_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format(name="Affero General", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. Unless required by applicable law or agreed to in writing, software distributed
        under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied. See the License for the specific language governing permissions and limitations under the
        License.""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "GPL-2.0": _GNU_NOTICE.format(name="General", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(name="General", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.0": _GNU_NOTICE.format(name="Library General", version="2"),
    "LGPL-2.1": _GNU_NOTICE.format(name="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_NOTICE.format(name="Lesser General", version="3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    PROPRIETARY: "All rights reserved.",
}

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
    any way out of the use of this software, even if advised of the possibility of such damage."""

# Warranty disclaimers that follow the grant clause in the full text of the short licences.
_DISCLAIMERS = {
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "MIT": """The software is provided "as is", without warranty of any kind, express or implied, including but not
        limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
        shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action
        of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other
        dealings in the software.""",
}

# Title lines from the full text of the longer licences.
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return `license` and `text` for the standard notices, full texts, titles and generated one-line notices."""
    templates = [
        *_NOTICES.items(),
        *(
            (spdx_id, f"{_NOTICES[spdx_id]} {disclaimer}")
            for spdx_id, disclaimer in _DISCLAIMERS.items()
        ),
        *_TITLES.items(),
        *(
            (spdx_id, f"Licensed under {name}")
            for spdx_id, names in _NAMES.items()
            for name in names
        ),
    ]
    rows = (
        F.struct(F.lit(spdx_id).alias("license"), F.lit(text).alias("text"))
        for spdx_id, text in templates
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
