"""Digests of the long licences, which are identified by hash only.

``licences.load_catalogue`` generates these rows from the published texts. They must be regenerated
whenever the canonical form changes.
"""

# SPDX identifier, length of the canonical text, and its SHA-256.
LONG_LICENCE_DIGESTS = (
    # Full licence texts.
    (
        "Apache-2.0",
        8273,
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    ),
    (
        "Artistic-1.0-Perl",
        4795,
        "1a5df4f99e94ec16aeb31c9b37b788a67225ff8ca721ce2d1f16f594626c6804",
    ),
    (
        "CC0-1.0",
        5583,
        "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf",
    ),
    (
        "GFDL-1.2",
        16237,
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    (
        "GFDL-1.3",
        18252,
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    (
        "GPL-1.0",
        9673,
        "f525fecad1a5138750ca5e31372a3ba3b2c137bafd3cdd33ff56c7cb55272ff0",
    ),
    (
        "GPL-2.0",
        14114,
        "58193e3602ff81e3bc14b58e8b67edcb8a3b5cf1d7f1bb24e67635b666d57560",
    ),
    (
        "GPL-3.0",
        27676,
        "1920fc83dae4adf59fed2d1a1a44b082bfca317508f97e6a3224368064e1140c",
    ),
    (
        "LGPL-2.0",
        19893,
        "990ceb105505f02848fb741ddce2af1b32beb68f56f9e0d2dc6fb1789ed3eeb6",
    ),
    (
        "LGPL-2.1",
        20778,
        "3294bd1c06b96255c07ad454076180611176b52511feac8d5e228afbd179a84d",
    ),
    (
        "LGPL-3.0",
        5854,
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    (
        "MPL-1.1",
        18643,
        "a21aea88e3297c36bedf712e6e2a2dac20d3f0e49e1ef28cf1c6fbee56819585",
    ),
    (
        "MPL-2.0",
        11895,
        "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
    ),
    # Without the "how to apply" appendix.
    (
        "Apache-2.0",
        7428,
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    (
        "GPL-1.0",
        7751,
        "0df31ed16bd250542c3aa8d01e842beff4937f3da1d9a8e0ad5f3780ed0e8b1a",
    ),
    (
        "GPL-2.0",
        11953,
        "891257ae7ce153653e663592d6ffc13f2b3a702ac41f7d0fa0d493db07ebee66",
    ),
    (
        "GPL-3.0",
        25683,
        "ebcb4ad3aa53e3efec018b4293320181b21d0b4be17933d1ea58e7e1a7632c7a",
    ),
    (
        "LGPL-2.0",
        18377,
        "0c6be698b5131fbf0850beae9ba405e4cb19ab68236fa26204ab584cdf8f3932",
    ),
    (
        "LGPL-2.1",
        19264,
        "67ecee223bbb41c236d5c95e5d749fb4e1e67dd9f3d16c62963b205e51083d56",
    ),
    # Licence terms only, as an excerpt.
    (
        "Apache-2.0",
        6777,
        "f2ed83ad0d8c877f72771744749dd093ea970de346a9080b05733a3ad6d460bc",
    ),
    (
        "CC0-1.0",
        5153,
        "8241c877a098b70013448aa7fbe14ca627d450a326d1697f14962c28f890eea5",
    ),
    (
        "GFDL-1.2",
        15181,
        "8bde6e41434c637d87a0ae907ddb25eb7392627ed0b6a8cfa9d0fac39d1e257b",
    ),
    (
        "GFDL-1.3",
        17227,
        "2b868ef0666af620ae98e893dc0d0ee57faffc219f9db6e0eb2d78f995ad8ff7",
    ),
    (
        "GPL-1.0",
        7666,
        "7782770a67946b6431642609c56618955cd1c4e16a6d39e3d5ee6264aee2db15",
    ),
    (
        "GPL-2.0",
        11868,
        "9336e2b280a1c078e6a823e1369fc116373ceb9ebccbaf5181223a9de028117d",
    ),
    (
        "GPL-3.0",
        25642,
        "e486d99ef5fc64b5812a554a5b1e1d935b1c29e811f96e20213b6c2a7c315e60",
    ),
    (
        "LGPL-2.0",
        18285,
        "d46a45b4a0595ea0cb3e78af7999ebc1e63f7b2a2404bf1343baa70387cdf1bb",
    ),
    (
        "LGPL-2.1",
        19168,
        "7941cbbbeab6c934da20f6f2a3a0ccf9251391533e12c4af06aac2ddb919083f",
    ),
    (
        "LGPL-3.0",
        5807,
        "d07e1c63dd355aa38a3ab5d315d8ecdab044f44f43aa5248231624cf46f88908",
    ),
    (
        "MPL-2.0",
        11853,
        "5a743e199bf6af86558ae6c464e27d983b9caade2657e0b684ea195f3e0f7e2e",
    ),
    (
        "PSF-2.0",
        1889,
        "86b397cbd97cb70a89487ae0e28d2ad58d409d5aff31d81767c05bdde9428426",
    ),
)
