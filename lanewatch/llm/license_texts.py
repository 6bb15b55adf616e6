"""Text templates for detecting common public license notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies the license ``label``. A ``key_phrase`` requires an exact word match."""

    label: str
    text: str
    key_phrase: bool = False


LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", key_phrase=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", key_phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", key_phrase=True),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "gpl",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
