{observations}
