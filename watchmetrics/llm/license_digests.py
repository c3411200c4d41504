"""Digests of complete common licences, of their terms alone, and of their standard file headers.

Made with ``licenses.known_digests`` from the published texts; to know more texts, add what it
returns for them. A change of the canonical form needs new digests.
"""

#: SPDX identifier, beginning, length and digest of the canonical text.
DIGESTS = [
    ("AGPL-3.0", "this file is fre", 179, "c63263e7f5e50aa8ee55c7312d92e62bc528e0df772844e63d62ca0af5c36cf3"),
    ("AGPL-3.0", "this file is fre", 179, "e7f77da740d78fb91b5cce4d415c5ea440ce44cf0a2432cda8f6db0ed6680841"),
    ("AGPL-3.0", "this file is fre", 194, "ddf5a164e1d804badc114980c73dd4f9897efb9600ca607a22142a53236df759"),
    ("AGPL-3.0", "this file is fre", 237, "0c38ec30bee6f1835a2c0222d540eb4f084063490d51791c23a203585a3d0c1c"),
    ("AGPL-3.0", "this library is ", 182, "a5e9da1ea86535a4a7269d93d3b39317936eda0a74f10a1c8b3921f3fb31669e"),
    ("AGPL-3.0", "this library is ", 182, "aa7b1fbd67d7ad33d12ec2ca6e6432666d1f1533eb370f5ef2a31dd17975d301"),
    ("AGPL-3.0", "this library is ", 197, "a512eed1d40f0b71841fcdfd4a963ff7e2dbe3c7ffcbd675d57ad9d96a82ff44"),
    ("AGPL-3.0", "this library is ", 240, "17b1e1d7413e51d7b0dbb83c41b0c32a9662abdcbbfe7807f184d8884a351d26"),
    ("AGPL-3.0", "this program is ", 182, "634e7c799ffb1742ee6e906f8f9bf1c4cfacb5b4ab69be115abe6b5a1cc46499"),
    ("AGPL-3.0", "this program is ", 182, "e5357afad32e207a5f7a868c9717839eb2e772ad53b75cd0e058909bc03586fd"),
    ("AGPL-3.0", "this program is ", 197, "048a9290372afa5253f6caa97f282a5a6166d21e51ff59bd517d4e048f536926"),
    ("AGPL-3.0", "this program is ", 240, "dcaf5fc7bcb7a7ddf0023e5716f0d0d0b8bfe3feec817b5b03d5de36b55f5250"),
    ("AGPL-3.0", "this software is", 183, "5e8e4b5bbd603a029bd16c6b1113e9af93bac11d043d3ee2af23cf3de3682c2a"),
    ("AGPL-3.0", "this software is", 183, "eae7c3a3ee47ba6c1920bf3d17f3b26dc9af272f6be939b7be988d31cedcf1aa"),
    ("AGPL-3.0", "this software is", 198, "505bd264ab2356c5cd232250438f6615110f974ce30c4e79e974b4b93e84a8dd"),
    ("AGPL-3.0", "this software is", 241, "a7b10b41a002b8c1fe2e4c403650c3a9d68bc944f09115055477a5193c8ff002"),
    ("Apache-2.0", "apache license v", 8842, "824065d72ca31b7c727341396be4cf76f464b15d9bef680a3638007ce92a009f"),
    ("Apache-2.0", "apache license v", 8870, "119e2da0e9ec849d113a40405b338c1bbbd2ef9194c22bf2740fa4e195411c40"),
    ("Apache-2.0", "apache license v", 9886, "04e64e0427d80fdde16fa8415931bf2c09bc943f13ec322a09df188bf23a3543"),
    ("Apache-2.0", "licensed to the ", 727, "a5fe818ca7b15e8c451518d82e53921562233c74efdfe4a8cb54b8bc0d7e730d"),
    ("Apache-2.0", "licensed under t", 497, "e8abe4007d73e5b3f989c082b6ef878c8d141549601a91646772f9664253f7bb"),
    ("Apache-2.0", "licensed under t", 501, "7a46cf4a5d56898d746584f4fe57bdf571d600a8f39d21063431d88929f803c7"),
    ("Apache-2.0", "licensed under t", 505, "343207b06f4a58f8035eee386b34eec5eef31b004dda4061354118d044d2d7fc"),
    ("Artistic-1.0-Perl", "the artistic lic", 5833, "e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2"),
    ("BSD-2-Clause", "redistribution a", 1161, "adbb9a8fb6729ea3993de76cb40430431186825e88d0e7c34a0d3ba889c79e6e"),
    ("BSD-2-Clause", "redistribution a", 1165, "1e3497e17318241bfc3e76e3c9878c7ed7eeb06f3ea79308062e38b3accaa8c1"),
    ("BSD-3-Clause", "redistribution a", 1348, "3e5c8641a9f45e83b3dedeaddebb43bffc642536cae1622ae66b8f31b3af1158"),
    ("BSD-3-Clause", "redistribution a", 1354, "5cd40933637aababdda6ab9a9a3f8d4c181b81d3f0d08ea1dcc5bb1f8d68de06"),
    ("CC0-1.0", "creative commons", 6691, "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e"),
    ("GFDL-1.2", "0 preamble the p", 18160, "da4c85448f47d22603d951c573ac545a667904a5f6eab0104964d422566c7ed2"),
    ("GFDL-1.2", "gnu free documen", 19583, "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60"),
    ("GFDL-1.3", "0 preamble the p", 20632, "1fdd53f1ef0ad288d6e9388b799ce36ae0484d524c9a2d2408a6f2f8e6dc5cef"),
    ("GFDL-1.3", "gnu free documen", 22018, "a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826"),
    ("GPL-1.0", "0 this license a", 7127, "061a29d66423037cdc5603340c058a06fde9763cafab1f532a6ed57cd3a514d5"),
    ("GPL-1.0", "gnu general publ", 9387, "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70"),
    ("GPL-1.0", "gnu general publ", 9415, "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc"),
    ("GPL-1.0", "gnu general publ", 11765, "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224"),
    ("GPL-1.0", "this file is fre", 172, "40117b31f09ef158c02fd983d9ecf3b049b41f68d4e67420ecb4593ccc278628"),
    ("GPL-1.0", "this file is fre", 172, "d7d7c22be022d2f3b08217ed5396d21c02ee9aae97e066c7e6634477125c15e7"),
    ("GPL-1.0", "this file is fre", 187, "b8d60214abc2934b20716e80a78434aad7a9e25c5b508651324edcf12a33d3ea"),
    ("GPL-1.0", "this file is fre", 215, "37e67f3bdaaa8f5e5a15da2dfde4259fdcc82678c563e0c2101713d7c8554bdb"),
    ("GPL-1.0", "this library is ", 175, "29afa764c25cc472b7a37145c9865159c0cbc48738d2df419556ef96ac0387e7"),
    ("GPL-1.0", "this library is ", 175, "4a2f456c68a7cc3f473919cddd0cf1fbb41e51a4873b5d4341c58aad78cd7ca2"),
    ("GPL-1.0", "this library is ", 190, "d4b1e9b9c293583ee8741252e124e5747da169c1c4df4bba816767a5a4b2857a"),
    ("GPL-1.0", "this library is ", 218, "995c79d2934a7b8ab4a62e4088591c1da9eadb5b9ccdbd805e5a1343dd8112c3"),
    ("GPL-1.0", "this program is ", 175, "2fb62b370cdd80c5758cd4cb4761e8dc536d6431cde08634a080449aa160391f"),
    ("GPL-1.0", "this program is ", 175, "3e89b8fdf960537da64b6fbead25f091416728d9fea523b46384f9a90974317d"),
    ("GPL-1.0", "this program is ", 190, "b13aade544f3ea19893f0c52f100ff5da226e0eaea8faadf7242daa365249ea6"),
    ("GPL-1.0", "this program is ", 218, "230eeee75b07fa71e4b1823e952c8e16292a543503bddcf2c8167da4b47a93d5"),
    ("GPL-1.0", "this software is", 176, "73e5db25a21957af8dfd83955fb8a440bd68e592d22ca1d960c5b3eab0ad2047"),
    ("GPL-1.0", "this software is", 176, "f0f350850efaed19d845430e36640f0932281212993b444907ba2d72b3876aee"),
    ("GPL-1.0", "this software is", 191, "6e1398f8335ad3150602aeb181377c0123b73ea520393d53ef08bccda3cab3df"),
    ("GPL-1.0", "this software is", 219, "ae858a9101276d41e1d4433b966135db4ef249c00eed95c1216bfc50ce7d6da0"),
    ("GPL-2.0", "0 this license a", 11702, "18c80b89f52dfade19e85841a3c7ccb098438b8bcd051003334df313c8768777"),
    ("GPL-2.0", "gnu general publ", 14455, "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808"),
    ("GPL-2.0", "gnu general publ", 14483, "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34"),
    ("GPL-2.0", "gnu general publ", 17117, "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821"),
    ("GPL-2.0", "this file is fre", 172, "8943e18f08c5a62eb6c2685ab77f0ae178954d09099ad514dc930db0226b0a0e"),
    ("GPL-2.0", "this file is fre", 172, "8979f0eeb5c37ae521959879f808cb063dda99ddfb1853a3f4b39b9093823593"),
    ("GPL-2.0", "this file is fre", 187, "5eff387a44cc49aea178a261218d9712f0deb74a275c9b4bff92598c8e6cf28e"),
    ("GPL-2.0", "this file is fre", 230, "1a940121f770585a70045e118277944574efef04e9bea29ebcfd815c5557a08f"),
    ("GPL-2.0", "this library is ", 175, "502944a133a6f6ad0f9c57bee8dd80e0d454455ebc3b8dd03a45b985de9fa33b"),
    ("GPL-2.0", "this library is ", 175, "ee959dc26e3be4a8b5e977661e312bf0fce1c1686457685388861d0c8a49f769"),
    ("GPL-2.0", "this library is ", 190, "da497be8e2f971f432b85c1a5bc708975c1a665183b4b2432ee911b287b16d01"),
    ("GPL-2.0", "this library is ", 233, "ee542c08990694552f514702b476482d1f53954da90ddb0d74a9f36c7ab8d7da"),
    ("GPL-2.0", "this program is ", 175, "adce8a6b2ee24dec3a6d4fc5cceda3710af3cc14e1b50b7367a1c5f700e44baf"),
    ("GPL-2.0", "this program is ", 175, "fd9b4ffb8c140011effa6a686aa685da078d7664eff018fface1d6e51715118a"),
    ("GPL-2.0", "this program is ", 190, "13fa6720f966670588ab54f05693d51375dd9e7512ccf98a8e3d2227f60a0cde"),
    ("GPL-2.0", "this program is ", 233, "a311bfb80ef013414e08cf2ea0128d424ffe3b22888612edd81cc8f04be43f8d"),
    ("GPL-2.0", "this software is", 176, "2c0b29f8547a9cf280050122bae71f3481febce57c963343c9de2d689ffe22af"),
    ("GPL-2.0", "this software is", 176, "6a0beb564f385f46adebe5731324991438e698bb3a6e2d8dd425e55b957426d3"),
    ("GPL-2.0", "this software is", 191, "df2287619d5aaa3997dc4f19ae2cbbb5ea010089b7b59b766f0e141fd6311e47"),
    ("GPL-2.0", "this software is", 234, "9a9c833747e30dcffcdd7d830f309d6559e516ef8803aadc8301a72874c7e85d"),
    ("GPL-3.0", "0 definitions th", 27556, "55c5278e056aae797ea003e141fd285b5f9c26885b62e1a274a7fbe5b31d03ae"),
    ("GPL-3.0", "gnu general publ", 30940, "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191"),
    ("GPL-3.0", "gnu general publ", 30968, "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636"),
    ("GPL-3.0", "gnu general publ", 33406, "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a"),
    ("GPL-3.0", "this file is fre", 172, "377920d1b7f7b42e959bff097788887d2999a8b9f51736e2d84764e77a319536"),
    ("GPL-3.0", "this file is fre", 172, "b1fef7ae789924d528c9911ce9f9e92383a9aebdcd5c5265cebcdff83d26e201"),
    ("GPL-3.0", "this file is fre", 187, "b88a12ead8c611ea2e492908c7650e6c82ef27d5713b6211432f63d7828c3111"),
    ("GPL-3.0", "this file is fre", 230, "79a699529fd8dfde843f90647a43687be4e4ca8c2a390984dd3b842fae3e774a"),
    ("GPL-3.0", "this library is ", 175, "6b3f56964500bad7dc915efa95d81113934cfafa855d41f89efb903c1b92c8e0"),
    ("GPL-3.0", "this library is ", 175, "6fa2160f735bf7e8172e67b6f1db4e4b7255343db2da1be78921353fb3b1660a"),
    ("GPL-3.0", "this library is ", 190, "27555f2f55877aaf7b371662727be4ebc247594394a99c5c993fb936db682bb3"),
    ("GPL-3.0", "this library is ", 233, "c5e87067a934f14b42245bff4c396099cb75da59bc29ab2e82b40be4a8396cd6"),
    ("GPL-3.0", "this program is ", 175, "606282202b9123fb03f26910efc9318d9d83396de95697fdc37b2e8767e4e657"),
    ("GPL-3.0", "this program is ", 175, "c8a003aed6854c9a76898f8cb4b7b21656080473574d6593a4f3570bd439be3c"),
    ("GPL-3.0", "this program is ", 190, "96faf4a963628aeb0b92f5f170a63c6d35dce6974d769dbe4f87916390a42e21"),
    ("GPL-3.0", "this program is ", 233, "66237b20dfaa335f5c003a3da64555538643deb65ca015c0d5fa588527312c4e"),
    ("GPL-3.0", "this software is", 176, "c7db28619cd2dd90385521db80fe8d1054ac691ed15ae0cfd619f4c0df31a2ba"),
    ("GPL-3.0", "this software is", 176, "dde57ecda692532baf15b8b3339d388915cfe3857e9655d3d33a42864db69f48"),
    ("GPL-3.0", "this software is", 191, "fe7350282da19b585e6a43807222ac3ec79460677feffcad7ae62809317592c7"),
    ("GPL-3.0", "this software is", 234, "9ba769d9cdbec2a19196fd981c3f91e677be0b9a206ce992d44cbec43146373c"),
    ("LGPL-2.0", "0 this license a", 17087, "4f66212c21abee9797b911bbb50f6c0f223a984ed7daad75f4127743e6bcd3aa"),
    ("LGPL-2.0", "gnu library gene", 22249, "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2"),
    ("LGPL-2.0", "gnu library gene", 22277, "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260"),
    ("LGPL-2.0", "gnu library gene", 24130, "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908"),
    ("LGPL-2.0", "this file is fre", 180, "623f0aedf92655fd9ff8f02d98b7e12ecf89b95250df15cb0ae6011041ffb5eb"),
    ("LGPL-2.0", "this file is fre", 180, "871da6cc4a0143a5a9711a636bf31ca413a18c8ce6535bc512f4c682f4d01909"),
    ("LGPL-2.0", "this file is fre", 195, "fa00ea689e5a50911ce77d7931ad30b6a01d48c83dd37fe914fea9024178f467"),
    ("LGPL-2.0", "this file is fre", 238, "5d33093cada8170d8b9b0fa9d5c957f3289f045269ea985590fd3e6fea07c6e4"),
    ("LGPL-2.0", "this library is ", 183, "9155572cbe71292d9773ce73acacad0053fb4a322cae0304691daa85c91a3c7d"),
    ("LGPL-2.0", "this library is ", 183, "a689cd96d3495fc86234132576af402966b0b2e0e868d4a5f3d0e8dc1ab955f4"),
    ("LGPL-2.0", "this library is ", 198, "15583ab5c83e40352b912af3ae5921eaec70e588cf4b904bbd8d7353eaa1edd1"),
    ("LGPL-2.0", "this library is ", 241, "c43dfbfc98e82261cca55e0f23ef1f050e26d0c829a70e80ef1e1d02c19576cc"),
    ("LGPL-2.0", "this program is ", 183, "098ef46144eaeda9316b2d1d081c27ce7033509ed172e47596d99c80df36a63a"),
    ("LGPL-2.0", "this program is ", 183, "ce94df6ea00070a92b90c7c7a3e83c2a4ac183657412452ba5be2de1b0edf896"),
    ("LGPL-2.0", "this program is ", 198, "3116a0e4f037a617d56ff92ea69c6e07744d664842e95820a6c2edd72cdebdbc"),
    ("LGPL-2.0", "this program is ", 241, "13b51bca90791ffbfdb062cc149385c8412d357c1bb14d07ea9b5b2aea79c0c3"),
    ("LGPL-2.0", "this software is", 184, "4fd51658794d933a6fc1f00aa71b6f99fe0fbeaadeadaed8e8350b78539fec63"),
    ("LGPL-2.0", "this software is", 184, "83a75ccac45d6f3b7e9fa6539d0ad7c08941fd6fa158760a01fe958c41c57023"),
    ("LGPL-2.0", "this software is", 199, "0116997b05958de8cb03ec6f88e99ae9dfd9057f877b69fafb6f3b98c455f72b"),
    ("LGPL-2.0", "this software is", 242, "d003a7393d0d308c049742184daa6205f69ae93743a72c15318754f913ecaa81"),
    ("LGPL-2.1", "0 this license a", 17550, "b3f73bf7fd15294609beadb407fc4b2c25835d6aee904324032582bf18130904"),
    ("LGPL-2.1", "gnu lesser gener", 23337, "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df"),
    ("LGPL-2.1", "gnu lesser gener", 23365, "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4"),
    ("LGPL-2.1", "gnu lesser gener", 25217, "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891"),
    ("LGPL-2.1", "this file is fre", 181, "77697a6ca4fcc834ec468f0a1f0a78d415de6a59e6ecf0c685324a090b6a4433"),
    ("LGPL-2.1", "this file is fre", 181, "cb76f3d474c30b825f65bd51b2fe7ac7a18750b61f43d0ebf309485b1adf552d"),
    ("LGPL-2.1", "this file is fre", 196, "2d92d2a5770605cc95f2199f03a37e3c03aa9aa57b48eba4368c26cb07fc1dae"),
    ("LGPL-2.1", "this file is fre", 239, "25ace33c8fbd782e41fae0c65ad0a79c59e7645ded0b8b56d31de6493c8e1973"),
    ("LGPL-2.1", "this library is ", 184, "9d99a4dac0a2a984190a74e9c8eecb23636c22a5513386a9ed4940f42b60977d"),
    ("LGPL-2.1", "this library is ", 184, "f9981feb5d41b2432e0f1473ef9567b23bcebe7d4968e9ba61399424ffc611d4"),
    ("LGPL-2.1", "this library is ", 199, "d89dfaa90d714dd855a66d902ffc5210e9699a0abfc533d10b6674e1bace6900"),
    ("LGPL-2.1", "this library is ", 242, "3d43f3599cd8306a5e9c7255077f3c826a7543312eda4ecf9d50975abeb8e95f"),
    ("LGPL-2.1", "this program is ", 184, "19ff1d43d580ee4446fa644fed55d9cfbe81c0873dab1dacf00e47043b84b082"),
    ("LGPL-2.1", "this program is ", 184, "4ab1b51ce449e7749fb1fc824ab6435261b483656cdad2ffbd956f0fea2953e4"),
    ("LGPL-2.1", "this program is ", 199, "352a3e3723cec2543fb27aeb3cd32022b17fcb517ecf180deae70cfb40be2371"),
    ("LGPL-2.1", "this program is ", 242, "4a756078c03f1bcc95b7e8fea9ee311b088dbf119ddca53410009bcc3e09136c"),
    ("LGPL-2.1", "this software is", 185, "6713caa4ae92c16df9d640ef33410d90d740e5b268a912b517311e4d2830b03d"),
    ("LGPL-2.1", "this software is", 185, "ff83dc8268a72a25c203e6ea5d25c07bba9d447bb143d31fdeb1f5544af4110f"),
    ("LGPL-2.1", "this software is", 200, "c0ab293224d406855f5acc42fced966298f9e52cbd8f53328c4f18337f9c9341"),
    ("LGPL-2.1", "this software is", 243, "3a99fd79c41e63bffc1f85252dbb1fd2a7147ed52f7d4e4f52881277d04f2097"),
    ("LGPL-3.0", "gnu lesser gener", 7104, "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("LGPL-3.0", "this file is fre", 179, "b131565ea34a9bc8b734cbc209c3f54e485dd277deacac596d42ff520e04e995"),
    ("LGPL-3.0", "this file is fre", 179, "fa9883f0d7559e716f45216c7ba9a97e6137b7c44ce512039e8d8d22d93e099d"),
    ("LGPL-3.0", "this file is fre", 194, "459d5218778b1fefec4cb62f1595a8508eec0f44ae149bb305ff05a8fb07eee8"),
    ("LGPL-3.0", "this file is fre", 237, "13a7250d131cef69dad2cc06bd4e1eaa68079643f77f4eda6a01eb2b5f06793e"),
    ("LGPL-3.0", "this library is ", 182, "b54563a9f5538d2152f3da67784b039b1872e3d476e62b4fb7cadf7e14a15177"),
    ("LGPL-3.0", "this library is ", 182, "e6a639a95c3589331027963f539269437b82efda39d6850e6b046340a03748ac"),
    ("LGPL-3.0", "this library is ", 197, "8eca40aa009642c8dc0c6166ee19de4ec2f449a179068c301d3e527ca15ade3e"),
    ("LGPL-3.0", "this library is ", 240, "26a2d582faf58185e991b7ac687ad265df7f70630b3fa29ed58df5a81c9e84ca"),
    ("LGPL-3.0", "this program is ", 182, "28ed98b73fefee8d712e49d8e526cfb021f2380d66cf0b07fad4f4abcfedc596"),
    ("LGPL-3.0", "this program is ", 182, "5083fac901c38a7c2d4669d36672297a903ceb3d47ffe8ee8b7de8d6e570d4be"),
    ("LGPL-3.0", "this program is ", 197, "5f41fb6127beb1ef6d0bc8f6cb467e4d80fcc19ba4901ec1bd87d3654717142a"),
    ("LGPL-3.0", "this program is ", 240, "3fb4aecf0c6eb4f5aebb042c6cc1b9d675906ede73b6337c2fc1cf64c21d126a"),
    ("LGPL-3.0", "this software is", 183, "1737634a962776c3a8da43f4d3a5733a546abd6c9a648931dadad21d747869f6"),
    ("LGPL-3.0", "this software is", 183, "5be14b5125c5c0727bdc43e60b35071635a435a99e3f5512d2b2801e86a23f05"),
    ("LGPL-3.0", "this software is", 198, "379e68b36180f99cc805d175f54944baa278cd81e0f2d0be4b8b9497a34f20cb"),
    ("LGPL-3.0", "this software is", 241, "818082cf270e828c7cd9be62a91e4a32c5bab4c3e85a096966cad366c312481f"),
    ("LGPL-3.0", "this version of ", 6930, "3c109b32fc12cedb18f514c338498353cbbafbc7ad3aa3aed8c864396943f25a"),
    ("MPL-1.1", "mozilla public l", 22447, "cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6"),
    ("MPL-2.0", "mozilla public l", 13661, "075fcdf87448c49dbad8c5f7963f0eb6907a3d8eae1b431ba2988508499ec0de"),
    ("MPL-2.0", "mozilla public l", 14342, "6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d"),
    ("MPL-2.0", "this source code", 184, "acb0bece3dc447740b87a4db23e0d425157552e4a33f273241a94444c2368900"),
]
