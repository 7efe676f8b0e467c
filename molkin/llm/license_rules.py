"""Known licence sentences, and the rules that identify a licence from a sequence of them."""

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public domain",
    "permissive",
    "weak copyleft",
    "copyleft",
    "non-commercial",
)

# Category for "All rights reserved". Applies only if no licence is granted, since many licences start with that notice.
RESERVED = "reserved"


class LicenseRule(NamedTuple):
    """Matches a licence when its sentences appear in order, separated by at most ``max_gap`` unknown sentences each."""

    license: str
    category: str
    sentences: tuple[str, ...]
    max_gap: int = 2


# Maps each SPDX identifier to its category, followed by the aliases used in licence notices.
_LICENSE_CATALOG = {
    "CC0-1.0": ("public domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-clause BSD", "New BSD"),
    "Apache-2.0": ("permissive", "Apache 2"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0"),
    "MPL-2.0": ("weak copyleft", "Mozilla Public License 2.0"),
    "LGPL-2.1": ("weak copyleft", "LGPLv2.1", "GNU Lesser General Public License 2.1"),
    "LGPL-3.0": ("weak copyleft", "LGPLv3", "GNU Lesser General Public License 3"),
    "GPL-2.0": ("copyleft", "GPLv2", "GNU GPL 2", "GNU General Public License 2"),
    "GPL-3.0": ("copyleft", "GPLv3", "GNU GPL 3", "GNU General Public License 3"),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License 3"),
    "CC-BY-SA-4.0": ("copyleft", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
}

# The grant in GNU licence headers. Version 3 joins the two clauses with a comma. Older headers use a
# semicolon, so they are parsed as two sentences.
_GNU_TERMS = "You can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"
_GNU_VERSION = "either version {} of the License, or (at your option) any later version"
_GNU_GRANT = f"{_GNU_TERMS}, {_GNU_VERSION}"
_GNU_LICENSES = {
    spdx_id: entry[-1].rsplit(" ", 1)
    for spdx_id, entry in _LICENSE_CATALOG.items()
    if "GPL" in spdx_id
}

# Variants of each sentence, taken from the published licence texts. SOMEONE is a placeholder for the copyright holder.
SENTENCES: dict[str, tuple[str, ...]] = {
    "mit grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    "mit condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "isc grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "bsd source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "bsd binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "bsd endorsement": (
        "Neither the name of SOMEONE nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    ),
    "apache grant": ('Licensed under the Apache License, Version 2.0 (the "License")',),
    "apache condition": (
        "You may not use this file except in compliance with the License",
    ),
    "mpl grant": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense grant": (
        "This is free and unencumbered software released into the public domain",
    ),
    "free software": ("This program is free software",),
    "rights reserved": ("All rights reserved",),
    "spdx tag": ("SPDX-License-Identifier",),
    **{
        f"{key} grant": (_GNU_GRANT.format(*name_and_version),)
        for key, name_and_version in _GNU_LICENSES.items()
    },
    **{
        f"{title} terms": (_GNU_TERMS.format(title),)
        for title, _ in _GNU_LICENSES.values()
    },
    **{
        f"version {version} or later": (_GNU_VERSION.format(version),)
        for _, version in _GNU_LICENSES.values()
    },
    **{
        f"{key} notice": tuple(f"Licensed under {name}" for name in (key, *entry[1:]))
        for key, entry in _LICENSE_CATALOG.items()
    },
    **{
        f"{key} id": (
            (key, f"{key}-only", f"{key}-or-later") if key in _GNU_LICENSES else (key,)
        )
        for key in _LICENSE_CATALOG
    },
}


def _make_rule(spdx_id: str, *sentences: str, max_gap: int = 2) -> LicenseRule:
    return LicenseRule(spdx_id, _LICENSE_CATALOG[spdx_id][0], sentences, max_gap)


# Rules consume the sentences they match, so when two share a prefix the longer one must come first.
RULES = (
    _make_rule(
        "BSD-3-Clause", "bsd grant", "bsd source", "bsd binary", "bsd endorsement"
    ),
    _make_rule("BSD-2-Clause", "bsd grant", "bsd source", "bsd binary"),
    _make_rule("MIT", "mit grant", "mit condition"),
    _make_rule("Apache-2.0", "apache grant", "apache condition"),
    *(
        _make_rule(spdx_id, "free software", f"{spdx_id} grant")
        for spdx_id in _GNU_LICENSES
    ),
    *(
        _make_rule(
            spdx_id, "free software", f"{title} terms", f"version {version} or later"
        )
        for spdx_id, (title, version) in _GNU_LICENSES.items()
    ),
    _make_rule("ISC", "isc grant"),
    _make_rule("MPL-2.0", "mpl grant"),
    _make_rule("Unlicense", "unlicense grant"),
    *(
        _make_rule(spdx_id, "spdx tag", f"{spdx_id} id", max_gap=0)
        for spdx_id in _LICENSE_CATALOG
    ),
    *(_make_rule(spdx_id, f"{spdx_id} notice") for spdx_id in _LICENSE_CATALOG),
    LicenseRule("All-Rights-Reserved", RESERVED, ("rights reserved",)),
)
