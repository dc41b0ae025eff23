"""Precomputed catalogue entries for licences whose texts are too long to embed.

Each line is the `build_catalogue` output for a published text: digest, length, prefix and suffix.
The first line covers the full text and the second the same text joined into one line. An optional
third covers only the numbered terms, which are unaffected by changes to an address or the appendix.
"""

LONG_LICENCE_DIGESTS = {
    ("Apache-2.0", "permissive"): """
f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2 8273 apachelicens erthelicense
6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6 8286 apachelicens erthelicense
bc74a67b685922c1ccb14a3d2e85cad504bcce34090139624fd8008786e6d652 7348 termsandcond nalliability
""",
    ("Artistic-1.0-Perl", "permissive"): """
e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c 4832 theartisticl urposetheend
0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2 4851 theartisticl urposetheend
""",
    ("CC0-1.0", "public_domain"): """
adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf 5583 creativecomm useofthework
a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336 5605 creativecomm useofthework
""",
    ("GFDL-1.2", "copyleft"): """
a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9 16237 gnufreedocum freesoftware
238d8a4238c0d5fceec72b424ec50bf1b94883ff1e82869b6c356e63584161eb 16222 gnufreedocum freesoftware
""",
    ("GFDL-1.3", "copyleft"): """
45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103 18252 gnufreedocum freesoftware
b37e4deb95e3a459601cd7eb2834673458ca66fa174f27ee006451fdd2975b59 18272 gnufreedocum freesoftware
""",
    ("GPL-1.0", "copyleft"): """
a049be41a372b9130e4a46e3fc990544aa991c635bce2e58f16792fedfc5610b 9649 gnugeneralpu lthereistoit
44cd84090480b82a005d91df42a7a89980a9157eedbbbab9a679e6260d09c44b 9568 gnugeneralpu lthereistoit
8bc0df9d39d895e77cad8aadb548e9a3224af087de72cf6e52e9aeb4397cc75f 5927 termsandcond fsuchdamages
""",
    ("GPL-2.0", "copyleft"): """
b00706f3ea6a9085d444740db6d39d0eba74a563db26c578c18518349a18e1e8 14092 gnugeneralpu fthislicense
608c02a09a55f14ee9673af3db008e265f43b87c0de965de39623a3c04f91c3d 14008 gnugeneralpu fthislicense
2f705b722cd4a7706dba97f3ef0d21d331570328f4aa978c031b65e3601d38f4 9722 termsandcond fsuchdamages
""",
    ("GPL-3.0", "copyleft"): """
4d64639dc0e9fb34ba5adaf0bd23f028c1cef6103882884f1b3fdb1a25da7840 27651 gnugeneralpu ynotlgplhtml
c3e387dc080dd7b0d59f128af2a027bc69b031a629faa8def6d2a3516d2c5f77 27694 gnugeneralpu ynotlgplhtml
2e4aaba4ac9f29a512c63fdef53cd4d74102f63891fd0498a207dffff6104871 22887 termsandcond eturnforafee
""",
    ("LGPL-2.0", "copyleft"): """
9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4 19895 gnulibraryge lthereistoit
e9f28b9f5aeab49d4e7f6f50f0c531ba4ad585f6e9df2c7c3fc1824962c40850 19883 gnulibraryge lthereistoit
176392061dbdb7109864f4e50975be6b44c0ea8ef53ca794d034da85457d12f1 14141 termsandcond fsuchdamages
""",
    ("LGPL-2.1", "copyleft"): """
c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce 20780 gnulessergen lthereistoit
7ae9f976629c657db02f5a431fb0e44e9d931db27b23a112cb2d361489cd92f0 20769 gnulessergen lthereistoit
25c561b719b1a3af9560faa012821702f9bf2974bee4e62b2df8642cfda7aefb 14520 termsandcond fsuchdamages
""",
    ("LGPL-3.0", "copyleft"): """
a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98 5854 gnulessergen orthelibrary
9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d 5874 gnulessergen orthelibrary
""",
    ("MPL-1.1", "copyleft"): """
d2015d3377f61ad043d464cc2d0320e350ee6bd9a59f85c01494c123f0e69624 18616 mozillapubli odifications
20dca88deed55b15db058639d4c20c773f5316db481e35ce895abed442693e2d 18612 mozillapubli odifications
""",
    ("MPL-2.0", "copyleft"): """
8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d 11895 mozillapubli iclicensev20
38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61 11917 mozillapubli iclicensev20
""",
}
