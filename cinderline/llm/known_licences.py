"""Built-in licence catalogue: the full texts of short licences and common one-line notices."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The standard wording of short licences, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

FULL_LICENCE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
}

# Components of licence names, and the phrases that precede a name in a notice.
_GNU_FAMILIES = (
    ("GPL", "", ("2.0", "3.0")),
    ("LGPL", "Lesser ", ("2.1", "3.0")),
    ("AGPL", "Affero ", ("3.0",)),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)


def _names() -> dict[str, list[str]]:
    """Map each SPDX identifier to the aliases used in licence notices."""
    aliases = {licence: [f"the {licence} License"] for licence in FULL_LICENCE_TEXTS}
    aliases["Apache-2.0"] += [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ]
    aliases["MPL-2.0"] = [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ]
    aliases["CC0-1.0"] = ["CC0", "CC0 1.0 Universal"]
    aliases["Unlicense"] = ["the Unlicense"]
    for family, variant, versions in _GNU_FAMILIES:
        for version in versions:
            titles = (
                f"the GNU {variant}General Public License",
                f"the GNU {family}",
                f"the {family}",
            )
            forms = product(
                titles,
                (", version ", " v"),
                dict.fromkeys([version, version.removesuffix(".0")]),
            )
            aliases[f"{family}-{version}"] = ["".join(parts) for parts in forms]
    for variant, (version, scope) in product(
        _CREATIVE_COMMONS_VARIANTS, (("3.0", "Unported"), ("4.0", "International"))
    ):
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in variant.split("-"))
        aliases[f"CC-{variant}-{version}"] = [
            f"a Creative Commons {terms} {version} {scope} License"
        ]
    return aliases


def licence_wordings() -> list[tuple[str, str]]:
    """Return a (licence identifier, text) pair for every wording in the catalogue."""
    wordings = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for licence, text in FULL_LICENCE_TEXTS.items():
        titles = (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        )
        wordings += [(licence, f"{title}\n{text}") for title in titles]
    for licence, aliases in _names().items():
        wordings.append((licence, f"SPDX-License-Identifier: {licence}"))
        wordings += [
            (licence, f"{prefix} {name}.")
            for prefix, name in product(_NOTICE_PREFIXES, [licence, *aliases])
        ]
    return wordings


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the catalogue as a DataFrame with `licence` and `text` columns."""
    serialized = F.lit(
        "\f".join(f"{licence}\t{text}" for licence, text in licence_wordings())
    )
    entries = spark.range(1, numPartitions=1).select(
        F.explode(F.split(serialized, "\f")).alias("entry")
    )
    fields = F.split("entry", "\t")
    return entries.select(fields[0].alias("licence"), fields[1].alias("text"))
