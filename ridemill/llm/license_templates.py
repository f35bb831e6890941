"""Notice templates for common licenses, and hard negatives that resemble them."""

# Standard notices and opening grant clauses of public licenses, keyed by license family.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license.",
        "under the BSD License",
        "under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
    ),
    "CC-BY": (
        "Licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial",
        "Licensed under CC BY-NC 4.0.",
        "CC BY-NC",
    ),
    "CC-BY-ND": (
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Creative Commons Attribution-NoDerivs",
        "Licensed under CC BY-ND 4.0.",
        "CC BY-ND",
    ),
    "CC-BY-SA": (
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike",
        "Licensed under CC BY-SA 4.0.",
        "CC BY-SA",
    ),
    "GPL": (
        "Licensed under the GNU General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee.",
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "under the MIT License",
        "under the terms of the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License.",
        "under the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0",
        "SPDX-License-Identifier: Unlicense",
    ),
}

# Boilerplate phrases that can appear around notices of any license family.
CONTEXT_PHRASES = (
    "This work is licensed",
    "This software is released",
    "This program is free software:",
    "Copyright the authors. All rights reserved.",
    "version 2",
    "version 3.0",
    "See the file LICENSE for the full terms.",
)

# Synthetic sentences that share vocabulary with license notices but do not declare a license.
HARD_NEGATIVES = (
    "The pub is licensed under the rules of the city.",
    "This software is released under a license of its own.",
    "You need a license to sell to the general public.",
    "She studied at MIT and now does software work.",
    "The Apache web server has a new version 2.4.",
    "The gnu is a lesser known animal of the plains.",
    "All seats are reserved, and all passengers have rights.",
    "The House of Commons granted permission to copy the report.",
    "Creative work deserves attribution.",
    "Mozilla released the source code of version 4.0.",
    "A public domain name is not free of charge.",
    "Send a CC by mail to the office in Raleigh, NC.",
    "Smoking is strictly prohibited under the terms of the lease.",
    "BSD and GNU tools differ in use.",
)

# Words too common to be unigram features. They are still used in bigrams with a non-stop word.
STOP_WORDS = frozenset(
    "a all and any are at be by can for in into is it may no of or the this to via with without you".split()
)
