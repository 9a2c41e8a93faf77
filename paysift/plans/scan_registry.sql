SELECT reg_seq, src_file, name, number, CVC, expire FROM card_registry
