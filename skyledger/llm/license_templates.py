"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A template that assigns ``label`` to passages with at least a ``containment`` fraction of its distinct words.

    A ``verbatim`` template must also match as a contiguous word sequence, as must each ``required`` phrase. A few
    unordered words are too weak a signal, so license names match verbatim and notices require distinguishing phrases.
    """

    label: str
    text: str
    containment: float = 1.0
    verbatim: bool = False
    required: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be in (0, 1]")


def _names(label: str, *names: str) -> list[LicenseTemplate]:
    return [LicenseTemplate(label, name, verbatim=True) for name in names]


def _build_gnu_notice(label: str, name: str, version: str) -> LicenseTemplate:
    """Build a template for the standard per-file header notice of a GNU license."""
    text = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as"
        f" published by the Free Software Foundation, either version {version} of the License, or (at your option)"
        " any later version."
    )
    return LicenseTemplate(label, text, 0.75, required=(name, f"version {version}"))


# Names of license families.
FAMILY_NAMES = (
    *_names("gpl", "GNU General Public License"),
    *_names("apache", "Apache License"),
    *_names("cc-by", "CC BY"),
    *_names("mit", "MIT License"),
)

# Names of specific licenses. Here and below, labels are SPDX identifiers where available.
LICENSE_NAMES = (
    *_names("agpl", "GNU Affero General Public License"),
    *_names("all-rights-reserved", "All rights reserved"),
    *_names("apache-2.0", "Apache License, Version 2.0", "Apache License 2.0"),
    *_names("cc-by-4.0", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    *_names("cc-by-nc", "CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    *_names("cc-by-nd", "CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    *_names("cc-by-sa", "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    *_names("cc0-1.0", "CC0 1.0"),
    *_names(
        "gpl-2.0",
        "GNU General Public License, version 2",
        "GNU General Public License v2",
    ),
    *_names(
        "gpl-3.0",
        "GNU General Public License, version 3",
        "GNU General Public License v3",
    ),
    *_names("lgpl", "GNU Lesser General Public License"),
    *_names(
        "mpl-2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"
    ),
)

# Standard license notices and grant clauses.
LICENSE_NOTICES = (
    _build_gnu_notice("agpl-3.0", "GNU Affero General Public License", "3"),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        ' software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR'
        " CONDITIONS OF ANY KIND, either express or implied.",
        0.8,
        required=("Apache",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
        0.85,
    ),
    _build_gnu_notice("gpl-2.0", "GNU General Public License", "2"),
    _build_gnu_notice("gpl-3.0", "GNU General Public License", "3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.9,
    ),
    _build_gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _build_gnu_notice("lgpl-3.0", "GNU Lesser General Public License", "3"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        0.85,
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        0.85,
        required=("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.9,
        required=("unencumbered software",),
    ),
)

TEMPLATES = FAMILY_NAMES + LICENSE_NAMES + LICENSE_NOTICES
