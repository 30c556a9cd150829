"""Text templates for common licenses and license notices."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

SPDX_TAG = "SPDX-License-Identifier:"

# Placeholder token that replaces AND and OR in an SPDX license expression.
SPDX_OPERATOR = "SpdxOperator"


class LicenseTemplate(NamedTuple):
    """One text variant of a license, named by its SPDX identifier where one exists.

    Phrases in {braces} distinguish it from other licenses, so each must match exactly.
    """

    license: str
    terms: str
    text: str


def _build_spdx_templates(
    license: str, terms: str, *texts: str
) -> list[LicenseTemplate]:
    """Build templates for an SPDX identifier, alone or in an expression, and for each text."""
    spdx_texts = (f"{{{prefix} {license}}}" for prefix in (SPDX_TAG, SPDX_OPERATOR))
    return [LicenseTemplate(license, terms, text) for text in (*spdx_texts, *texts)]


def _build_phrase_templates(
    license: str, terms: str, *texts: str
) -> list[LicenseTemplate]:
    return [LicenseTemplate(license, terms, f"{{{text}}}") for text in texts]


def _build_creative_commons_templates(
    code: str, title: str, terms: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{code}-{version}", terms, f"{{{name} {version}}}")
        for version in ("3.0", "4.0")
        for name in (f"CC {code}", f"Creative Commons {title}")
    ]


def _build_gnu_templates(
    code: str, title: str, version: str, date: str
) -> list[LicenseTemplate]:
    name = f"{{GNU {title} License}}"
    version_phrase = f"{{version {version}}}"
    return _build_spdx_templates(
        f"{code}-{float(version)}",
        "copyleft",
        f"{name} {{Version {version}, {date}}}",
        f"under the {name}, {version_phrase}",
        f"""free software: you can redistribute it and/or modify it under the terms of the {name}
        as published by the Free Software Foundation, either {version_phrase} of the License, or
        (at your option) any later version.""",
    )


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
    may be used to {endorse or promote} products derived from this software without specific prior
    written permission."""

TEMPLATES = (
    *_build_spdx_templates(
        "MIT",
        "permissive",
        "under the {MIT License}",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    *_build_spdx_templates(
        "Apache-2.0",
        "permissive",
        "{Apache License} {Version 2.0, January 2004}",
        "under the {Apache License}, Version {2.0}",
        """Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this
        file except in compliance with the License.""",
    ),
    *_build_spdx_templates(
        "BSD-2-Clause",
        "permissive",
        "under the {BSD 2-Clause} License",
        _BSD_CONDITIONS,
    ),
    *_build_spdx_templates(
        "BSD-3-Clause",
        "permissive",
        "under the {BSD 3-Clause} License",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}",
    ),
    *_build_spdx_templates(
        "ISC",
        "permissive",
        "under the {ISC License}",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    *_build_spdx_templates(
        "MPL-2.0",
        "copyleft",
        "{Mozilla Public License} Version {2.0}",
        "under the {Mozilla Public License}, version {2.0}",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    *_build_gnu_templates("GPL", "General Public", "1", "February 1989"),
    *_build_gnu_templates("GPL", "General Public", "2", "June 1991"),
    *_build_gnu_templates("GPL", "General Public", "3", "29 June 2007"),
    *_build_gnu_templates("LGPL", "Library General Public", "2", "June 1991"),
    *_build_gnu_templates("LGPL", "Lesser General Public", "2.1", "February 1999"),
    *_build_gnu_templates("LGPL", "Lesser General Public", "3", "29 June 2007"),
    *_build_gnu_templates("AGPL", "Affero General Public", "3", "19 November 2007"),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "restricted"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "restricted"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    *_build_phrase_templates("CC0-1.0", "public_domain", "CC0 1.0"),
    *_build_spdx_templates(
        "Unlicense",
        "public_domain",
        "This is free and {unencumbered} software released into the {public domain}.",
    ),
    *_build_phrase_templates(
        "All-Rights-Reserved",
        "proprietary",
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
)
