"""Precomputed digests of the canonical forms of long licences, whose texts are not bundled.

Each digest is the ``text_sha256`` that ``scan_licenses`` reports for the published text, and must
be recomputed if the canonical form changes. The text of a GNU licence does not itself allow later
versions, hence the ids that end in ``-only``.
"""

# (SPDX id, digest) pairs. A licence with an appendix has three digests: the full text, the terms
# with their closing line, and the terms alone.
KNOWN_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("Apache-2.0", "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea"),
    (
        "GFDL-1.2-only",
        "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    ),
    (
        "GFDL-1.3-only",
        "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    ),
    (
        "GPL-1.0-only",
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    ),
    (
        "GPL-1.0-only",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    ),
    (
        "GPL-1.0-only",
        "ac75feb5a9de76b37b1837142552adec4ab94813e23b2356424b64fadd4e548d",
    ),
    (
        "GPL-2.0-only",
        "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    ),
    (
        "GPL-2.0-only",
        "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
    ),
    (
        "GPL-2.0-only",
        "61c7594478130a1142eb250d89fafcca97fdbdfd932a922a1164815dcea8d299",
    ),
    (
        "GPL-3.0-only",
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    ),
    (
        "GPL-3.0-only",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
    (
        "GPL-3.0-only",
        "f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a",
    ),
    (
        "LGPL-2.0-only",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ),
    (
        "LGPL-2.0-only",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    (
        "LGPL-2.0-only",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ),
    (
        "LGPL-2.1-only",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-2.1-only",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-2.1-only",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ),
    (
        "LGPL-3.0-only",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-1.1", "c202efd34f0ebad544d7f6488dd4d2419fb80f218fc3004e2f80f2976442138c"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)
