"""Licence names, notice templates and negative examples used to train the licence classifier."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The name variants of a licence family and passages from its standard notices."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Notice format strings with a placeholder for any licence name.
NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "This project is distributed under the terms of {}",
    "Content is available under {} unless otherwise noted",
    "Use of this source code is governed by {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

_GNU_GRANT_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation"
)
_GNU_COPY_NOTICE = "You should have received a copy of the GNU {} along with this"

# Public names, SPDX identifiers and wording of widely used licences.
LICENSE_FAMILIES = {
    "Apache": LicenseFamily(
        ("the Apache License, Version 2.0", "Apache-2.0", "the Apache License 2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
        ),
    ),
    "MIT": LicenseFamily(
        ("the MIT License", "MIT", "an MIT-style license", "the Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the '
            "Software without restriction",
            "The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software.",
        ),
    ),
    "BSD": LicenseFamily(
        ("the BSD License", "BSD-3-Clause", "BSD-2-Clause", "a BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        ("the ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "the GNU General Public License",
            "the GNU General Public License, version 2",
            "the GNU General Public License, version 3",
            "the GNU GPL",
            "GPL-2.0",
            "GPL-3.0-or-later",
            "GPLv2",
            "GPLv3",
        ),
        tuple(
            text.format("General Public License")
            for text in (_GNU_GRANT_NOTICE, _GNU_COPY_NOTICE)
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "the GNU Lesser General Public License",
            "the GNU Lesser General Public License, version 3",
            "the GNU Library General Public License, version 2",
            "the GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0-or-later",
        ),
        tuple(
            text.format("Lesser General Public License")
            for text in (_GNU_GRANT_NOTICE, _GNU_COPY_NOTICE)
        ),
    ),
    "AGPL": LicenseFamily(
        (
            "the GNU Affero General Public License",
            "the GNU Affero General Public License, version 3",
            "the GNU AGPL",
            "AGPL-3.0",
            "AGPLv3",
        ),
        tuple(
            text.format("Affero General Public License")
            for text in (_GNU_GRANT_NOTICE, _GNU_COPY_NOTICE)
        ),
    ),
    "MPL": LicenseFamily(
        (
            "the Mozilla Public License",
            "the Mozilla Public License, version 2.0",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "EPL": LicenseFamily(
        (
            "the Eclipse Public License",
            "the Eclipse Public License 2.0",
            "EPL-1.0",
            "EPL-2.0",
        ),
        (
            "This program and the accompanying materials are made available under the terms of "
            "the Eclipse Public License",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "a Creative Commons Attribution 4.0 International License",
            "the Creative Commons Attribution License",
        )
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
            "the Creative Commons Attribution-ShareAlike License",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "CC BY-ND 4.0",
            "CC BY-ND 3.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        )
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC 4.0",
            "CC BY-NC 3.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
            "the Creative Commons Attribution-NonCommercial-ShareAlike License",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "has waived all copyright and related or neighboring rights to this work",
        ),
    ),
    "proprietary": LicenseFamily(
        ("a proprietary license",),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Copyright lines that often precede a notice and do not affect its licence family.
PREAMBLES = (
    "Copyright (c) 2019 The Authors.",
    "Copyright 2004-2021 Example Inc. All rights reserved.",
)

# Formats for licence names outside any known family. The placeholder takes a made-up word.
UNKNOWN_LICENSE_FORMATS = (
    "the {} License",
    "the {} Public License, version 3",
    "the {} License, Version 2.0",
    "{}",
    "{} 4.0",
    "{}-2.0",
)

# Sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The Apache helicopter is named after the Apache people.",
    "We run Apache Spark, version 2.0 or later, on BSD and GNU systems.",
    "The museum is open to the general public free of charge.",
    "You need a license to drive, and a copy of it must be kept in the car.",
    "The bar is licensed to sell wine under the terms of a local law.",
    "All seats are reserved, and all rights of way remain open.",
    "Human rights apply to all, with or without the permission of any person.",
    "Send the file by mail and put the authors in CC.",
    "The domain is public, and this work is in progress.",
    "The creative team met in the commons to discuss attribution.",
    "Mozilla released a new version during the eclipse.",
    "This program is part of a software project and may not be used without the source code.",
    "The following conditions are met in most of the documentation files.",
    "He was released under the condition that the terms stay confidential.",
)
