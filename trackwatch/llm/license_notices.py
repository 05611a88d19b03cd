"""Notice templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template. Every key phrase must match word for word; if none are given, the full text must."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The three license references that every scan reports.
BASE_NOTICES = (
    Notice("mit-reference", "mit", "under the MIT License"),
    Notice("apache-2-reference", "apache-2", "Apache License, Version 2"),
    Notice("cc-by-nc-reference", "cc-by-nc", "CC BY-NC"),
)

# Adds more short references and the opening sentences of the standard notices for common public licenses.
NOTICES = (
    *BASE_NOTICES,
    Notice("gpl-2-reference", "gpl-2", "GNU General Public License, version 2"),
    Notice("gpl-3-reference", "gpl-3", "GNU General Public License, version 3"),
    Notice("lgpl-reference", "lgpl", "GNU Lesser General Public License"),
    Notice("agpl-reference", "agpl", "GNU Affero General Public License"),
    Notice("cc-by-sa-reference", "cc-by-sa", "CC BY-SA"),
    Notice("cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0-reference", "cc0", "CC0 1.0"),
    Notice("reservation", "all-rights-reserved", "All rights reserved"),
    Notice("mit-identifier", "mit", "SPDX-License-Identifier: MIT"),
    Notice("apache-2-identifier", "apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Notice(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("hereby granted, free of charge", "without restriction"),
    ),
    *(
        Notice(
            f"gpl-{version}-grant",
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"General Public License as published by the Free Software Foundation, either version {version} of "
            "the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Notice(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "provided that"),
    ),
    Notice(
        "mpl-2-grant",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense-grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
